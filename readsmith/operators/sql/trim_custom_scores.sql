-- Both compat trims under the bad set '#', '+', '4'.
SELECT file_id, read_idx, seq,
       substr(seq, 1, least(length(seq), nullif(greatest(instr(phred, '#') - 1, 0), 0),
                            nullif(greatest(instr(phred, '+') - 1, 0), 0),
                            nullif(greatest(instr(phred, '4') - 1, 0), 0))) AS trailing,
       repeat(' ', length(regexp_extract(phred, '^(.*)[#+4]', 1))) ||
         substr(seq, length(regexp_extract(phred, '^(.*)[#+4]', 1)) + 2) AS leading
FROM parsed WHERE valid
