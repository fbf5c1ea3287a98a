"""Queries compared with DuckDB SQL that states their result over the same tables."""

import os

import duckdb
import pytest

from readsmith.plans import queries as q
from tests.helpers import norm

HERE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
PARSE = os.path.join(HERE, "readsmith", "sources", "fastq_records.sql")
SQL_DIR = os.path.join(HERE, "readsmith", "operators", "sql")
QUERIES = {
    "fastq_parse": q.fastq_parse,
    "trim_summary_per_file": q.trim_summary_per_file,
    "trimmed_length_distribution": q.trimmed_length_distribution,
    "trim_compare_standard": q.trim_compare_standard,
    "bad_score_census": q.bad_score_census,
    "compat_scan_hazards": q.compat_scan_hazards,
    "fastq_validate": q.fastq_validate,
    "delivery_resolution": q.delivery_resolution,
    "trim_custom_scores": q.trim_custom_scores,
    "trim_leading_standard": q.trim_leading_standard,
    "min_length_filter": q.min_length_filter,
    "crop_reads": q.crop_reads,
    "gc_content_per_file": q.gc_content_per_file,
    "overrepresented_sequences": q.overrepresented_sequences,
    "align_too_short": q.align_too_short,
}


def oracle(name):
    parse = open(PARSE).read()
    if name == "fastq_parse":
        return parse
    return f"WITH parsed AS (\n{parse}\n)\n" + open(os.path.join(SQL_DIR, f"{name}.sql")).read()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_equals_sql(spark, sf, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    con = duckdb.connect()
    for t in ["fastq_lines", "fastq_files", "seq_runs"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    exp = con.execute(oracle(name)).df()
    got = QUERIES[name](spark, folder).toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(exp.columns)
    g = sorted((tuple(norm(x) for x in r) for r in got[cols].itertuples(index=False)), key=repr)
    e = sorted((tuple(norm(x) for x in r) for r in exp[cols].itertuples(index=False)), key=repr)
    assert g == e
