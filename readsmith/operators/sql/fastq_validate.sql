-- Per delivered file: line counts, CRLF, record counts by validity and reason, and whether it is known.
SELECT l.file_id, l.lines, l.duplicate_rows, l.crlf,
       coalesce(r.records, 0) AS records, coalesce(r.valid_records, 0) AS valid_records,
       coalesce(r.short_record, 0) AS short_record, coalesce(r.bad_header, 0) AS bad_header,
       coalesce(r.bad_separator, 0) AS bad_separator, coalesce(r.length_mismatch, 0) AS length_mismatch,
       coalesce(r.empty_reads, 0) AS empty_reads,
       l.file_id IN (SELECT file_id FROM fastq_files) AS known
FROM (SELECT file_id, count(DISTINCT line_no) AS lines, count(*) - count(DISTINCT line_no) AS duplicate_rows,
             bool_or(suffix(line, chr(13))) AS crlf
      FROM fastq_lines GROUP BY file_id) l
LEFT JOIN (SELECT file_id, count(*) AS records, count(*) FILTER (WHERE valid) AS valid_records,
                  count(*) FILTER (WHERE reason = 'short_record') AS short_record,
                  count(*) FILTER (WHERE reason = 'bad_header') AS bad_header,
                  count(*) FILTER (WHERE reason = 'bad_separator') AS bad_separator,
                  count(*) FILTER (WHERE reason = 'length_mismatch') AS length_mismatch,
                  count(*) FILTER (WHERE valid AND length(seq) = 0) AS empty_reads
           FROM parsed GROUP BY file_id) r ON l.file_id = r.file_id
