"""Wide applicant rows are read and prepared once, in one projection."""

from pyspark.ml import PipelineModel

from tabprep.operators import models
from tabprep.plans import applicants


def test_held_out_rows_are_scored_from_the_stored_vectors(spark, scratch, monkeypatch):
    full = models.gbt
    monkeypatch.setattr(models, "gbt", lambda arities, seed: full(arities, rounds=2, depth=2, seed=seed))
    # Made-up applicants; every fifth is sent twice.
    number, code = "CAST(id * 7 % 50 AS STRING)", "element_at(array('x', 'y', 'z'), CAST(id % 3 AS INT) + 1)"
    target = "CAST(CAST(id * 7 % 50 > 20 AS INT) AS STRING)"
    df = spark.range(300).selectExpr("CAST(id AS STRING) AS ID", f"{number} AS VAR_1", f"{code} AS VAR_2", f"{target} AS target")
    df = df.union(df.where("ID % 5 = 0"))
    model, scored = applicants.fit_and_score_model(spark, df, scratch)
    stored = spark.read.parquet(f"{scratch}/features")
    assert stored.groupBy("ID", "split").count().exceptAll(applicants.training_split(df).groupBy("ID", "split").count()).isEmpty()
    assert stored.count() == df.count()
    assert isinstance(model, PipelineModel)
    held = applicants.training_split(df).where("split <> 'training'")
    raw = model.transform(held).select("split", "label", models.score_column("gbt"))
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, raw.collect()))
