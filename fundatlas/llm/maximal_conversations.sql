WITH turns AS (
    SELECT DISTINCT conv_id, turn, greatest(turn, 0) // 4096 AS part,
           coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS said,
           md5(length(speaker) || ':' || speaker || ':' || said) AS digest
    FROM conversations
    WHERE conv_id IS NOT NULL
), distinct_conversations AS (
    SELECT digests, min(conv_id) AS conv_id, count(*) AS n_copies
    FROM (SELECT conv_id, string_agg(digest ORDER BY part, turn NULLS LAST, digest) AS digests FROM turns GROUP BY conv_id)
    GROUP BY digests
), maximal AS (
    SELECT conv_id, n_copies FROM distinct_conversations
    QUALIFY NOT starts_with(lead(digests, 1, '') OVER (ORDER BY digests), digests)
)
SELECT conv_id, part, count(*) AS n_turns, n_copies,
       string_agg('<|im_start|>' || speaker || chr(10) || said || '<|im_end|>' || chr(10), ''
                  ORDER BY turn NULLS LAST, digest) AS text,
       sum(if(speaker = 'assistant', length(said || '<|im_end|>') + 1, 0))::BIGINT AS trained_chars
FROM turns JOIN maximal USING (conv_id)
GROUP BY conv_id, part, n_copies
