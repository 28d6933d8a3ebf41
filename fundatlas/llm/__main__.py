"""Command-line interface for the corpus operators: ``python -m fundatlas.llm JOB --data-dir FOLDER``."""

from fundatlas.cli import main
from fundatlas.llm import queries

JOBS = (
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.predicted_quality,
    queries.texts_without_copied_blocks,
    queries.near_copy_classes,
    queries.mixed_documents,
    queries.packed_pieces,
    queries.maximal_conversations,
    queries.archived_pages,
    queries.nearest_embeddings,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
