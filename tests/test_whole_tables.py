"""Tables stored as folders of part files, wide categories, and values with line breaks."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from equitab.functions.numeric import share2
from equitab.plans import credit, ingest, predictions, recidivism
from equitab.sources.delimited import read_delimited
from equitab.streaming import jobs


def test_streams_read_folders_of_part_files(spark, sf0001, tmp_path):
    for name in ("screenings", "model_predictions", "credit_applications"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path)
    for streamed, batch in ((jobs.screening_stream_ingest, ingest.screening_ingest), (jobs.prediction_stream_ingest, ingest.prediction_ingest),
                            (jobs.screening_stream_group_rates, recidivism.recidivism_by_race), (jobs.prediction_stream_di, predictions.prediction_disparate_impact)):
        want = batch(spark, folder)
        got = streamed(spark, folder).select(want.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) and want.count()


def test_credit_jobs_take_any_number_of_purposes(spark, sf0001, tmp_path):
    apps = spark.read.parquet(os.path.join(sf0001, "credit_applications.parquet"))
    apps.withColumn("purpose", F.concat(F.lit("p"), F.pmod("application_id", F.lit(80)))).write.parquet(str(tmp_path / "credit_applications.parquet"))
    features = credit.credit_feature_matrix(spark, str(tmp_path)).select("feature").distinct().count()
    assert features > 80 and credit.credit_one_hot(spark, str(tmp_path)).count()
    assert credit.train_test_assignment(spark, str(tmp_path)).where("is_test").count()


def test_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,"two\nlines, ""quoted"""\n2,NA\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])
    assert [tuple(r) for r in read_delimited(spark, str(tmp_path), schema).collect()] == [(1, 'two\nlines, "quoted"'), (2, None)]


def test_ties_round_to_even(spark):
    row = spark.range(1).select(share2(F.lit(23), F.lit(40)), share2(F.lit(1), F.lit(8)), share2(F.lit(1), F.lit(0))).first()
    assert tuple(row) == (0.58, 0.12, None)
