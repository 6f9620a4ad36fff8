"""Delimited text reading and audit-request parsing."""

from pyspark.sql import types as T
from equitab.sources.delimited import read_delimited


def test_csv_tokens_quotes_and_spaces(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        ",Credit amount,purpose,note\n"
        '1,100,"car, used", kept \n'
        "2,NA,N/A,\n"
        "3,,null,NaN\n"
        '4,N/A,"radio/TV","NA "\n')
    schema = T.StructType([T.StructField("row", T.LongType()),
                           T.StructField("Credit amount", T.IntegerType()),
                           T.StructField("purpose", T.StringType()),
                           T.StructField("note", T.StringType())])
    rows = sorted(tuple(r) for r in read_delimited(spark, str(path), schema).collect())
    assert rows == [(1, 100, "car, used", " kept "), (2, None, None, None),
                    (3, None, None, None), (4, None, "radio/TV", "NA ")]
