-- FASTQ records from the fastq_lines table: four lines per record after collapsing
-- repeated rows, removing one trailing carriage return, and ignoring empty lines
-- after a file's last non-empty line.
WITH clean AS (
  SELECT DISTINCT file_id, line_no,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS line
  FROM fastq_lines),
last_line AS (
  SELECT file_id, max(line_no) FILTER (WHERE line <> '') AS last_no FROM clean GROUP BY file_id),
rec AS (
  SELECT c.file_id, c.line_no // 4 AS read_idx,
         max(CASE WHEN c.line_no % 4 = 0 THEN c.line END) AS name1,
         max(CASE WHEN c.line_no % 4 = 1 THEN c.line END) AS seq,
         max(CASE WHEN c.line_no % 4 = 2 THEN c.line END) AS name2,
         max(CASE WHEN c.line_no % 4 = 3 THEN c.line END) AS phred
  FROM clean c JOIN last_line l ON c.file_id = l.file_id
  WHERE c.line_no <= l.last_no
  GROUP BY 1, 2),
judged AS (
  SELECT *,
         CASE WHEN name1 IS NULL OR seq IS NULL OR name2 IS NULL OR phred IS NULL THEN 'short_record'
              WHEN NOT starts_with(name1, '@') THEN 'bad_header'
              WHEN NOT starts_with(name2, '+') THEN 'bad_separator'
              WHEN length(seq) <> length(phred) THEN 'length_mismatch' END AS reason
  FROM rec)
SELECT file_id, CAST(read_idx AS BIGINT) AS read_idx, name1, seq, name2, phred,
       reason IS NULL AS valid, reason
FROM judged
