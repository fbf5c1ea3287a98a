-- Valid reads shorter than the 72 bases the seed guarantee needs.
SELECT file_id, read_idx, CAST(length(seq) AS INTEGER) AS length FROM parsed WHERE valid AND length(seq) < 72
