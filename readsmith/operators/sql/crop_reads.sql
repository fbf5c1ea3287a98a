-- Ten leading bases removed, at most fifty kept.
SELECT file_id, read_idx, substr(seq, 11, 50) AS seq, substr(phred, 11, 50) AS phred FROM parsed WHERE valid
