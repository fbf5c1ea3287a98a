-- Per path: deliveries, the latest one (NULL arrival earliest, ties to the larger file_id), the others.
SELECT d.path, d.run_id, n.deliveries, d.file_id AS chosen_file_id, d.arrived_at AS chosen_arrived_at,
       coalesce(o.superseded, []::BIGINT[]) AS superseded, coalesce(c.chosen_lines, 0) AS chosen_lines
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC NULLS LAST, file_id DESC) AS rk
      FROM (SELECT DISTINCT * FROM fastq_files)) d
JOIN (SELECT path, count(DISTINCT file_id) AS deliveries FROM fastq_files GROUP BY path) n ON d.path = n.path
LEFT JOIN (SELECT f.path, list(DISTINCT f.file_id ORDER BY f.file_id) AS superseded
           FROM fastq_files f
           JOIN (SELECT path, arg_max(file_id, (arrived_at IS NOT NULL, arrived_at, file_id)) AS best
                 FROM fastq_files GROUP BY path) b ON f.path = b.path AND f.file_id <> b.best
           GROUP BY f.path) o ON d.path = o.path
LEFT JOIN (SELECT file_id, count(DISTINCT line_no) AS chosen_lines FROM fastq_lines GROUP BY file_id) c
       ON d.file_id = c.file_id
WHERE d.rk = 1
