SELECT provno, kabkotno, kode2010, provinsi, kabkot, kabcode_nu, kode2010b FROM legacy_boundaries
