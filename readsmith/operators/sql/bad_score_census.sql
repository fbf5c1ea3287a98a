-- Per file and default bad character: occurrences, reads containing it, reads starting with it.
SELECT p.file_id, c.ch,
       sum(length(p.phred) - length(replace(p.phred, c.ch, ''))) AS occurrences,
       count(*) FILTER (WHERE instr(p.phred, c.ch) > 0) AS reads,
       count(*) FILTER (WHERE starts_with(p.phred, c.ch)) AS at_start
FROM parsed p, (SELECT unnest(['!', '"', '#', '$', '%', '&']) AS ch) c
WHERE p.valid
GROUP BY 1, 2
