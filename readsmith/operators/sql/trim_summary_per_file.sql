-- Per file: reads, bases, and bases kept by the compat and standard trailing trims (default bad set).
SELECT file_id, count(*) AS reads, sum(length(seq)) AS bases_in,
       sum(least(length(seq),
                 nullif(greatest(instr(phred, '!') - 1, 0), 0), nullif(greatest(instr(phred, '"') - 1, 0), 0),
                 nullif(greatest(instr(phred, '#') - 1, 0), 0), nullif(greatest(instr(phred, '$') - 1, 0), 0),
                 nullif(greatest(instr(phred, '%') - 1, 0), 0), nullif(greatest(instr(phred, '&') - 1, 0), 0)))
         AS kept_compat,
       sum(length(regexp_extract(phred, '^[^!-&]*', 0))) AS kept_standard,
       count(*) FILTER (WHERE length(regexp_extract(phred, '^[^!-&]*', 0)) = 0 AND length(seq) > 0) AS emptied_standard,
       count(*) FILTER (WHERE length(regexp_extract(phred, '^[^!-&]*', 0)) < length(seq)) AS touched_standard
FROM parsed WHERE valid
GROUP BY file_id
