-- Per file: records on which the original scanner and trim misbehave.
SELECT c.file_id, coalesce(at_quality, 0) AS at_quality, coalesce(plus_quality, 0) AS plus_quality,
       coalesce(empty, 0) AS empty, coalesce(bad_first, 0) AS bad_first, c.crlf_lines
FROM (
  SELECT file_id, count(DISTINCT line_no) FILTER (WHERE suffix(line, chr(13))) AS crlf_lines
  FROM fastq_lines GROUP BY file_id) c
LEFT JOIN (
  SELECT file_id,
         count(*) FILTER (WHERE starts_with(phred, '@')) AS at_quality,
         count(*) FILTER (WHERE starts_with(phred, '+')) AS plus_quality,
         count(*) FILTER (WHERE length(seq) = 0) AS empty,
         count(*) FILTER (WHERE length(phred) > 0 AND substr(phred, 1, 1) IN ('!', '"', '#', '$', '%', '&')) AS bad_first
  FROM parsed WHERE valid GROUP BY file_id) s ON c.file_id = s.file_id
