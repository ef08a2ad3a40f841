"""Feature vectors: labels, numeric and categorical arrays, nominal slot metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.text import NUMBER_PATTERN, quote_name


def label_value(c: str | Column) -> Column:
    """The label as a double; a NULL or non-numeric label fails the job that reads it."""
    c = F.col(quote_name(c)) if isinstance(c, str) else c
    ok = c.isNotNull() & c.rlike(NUMBER_PATTERN)
    return F.when(ok, c.try_cast("double")).otherwise(
        F.raise_error(F.concat(F.lit("unusable label: "), F.coalesce(c, F.lit("NULL"))))
    )


def numeric_array(columns: Sequence[str]) -> Column:
    """The columns as one array of doubles, NULL read as 0."""
    return F.array(*[F.coalesce(F.col(quote_name(c)).cast("double"), F.lit(0.0)) for c in columns]).cast("array<double>")


def index_array(columns: Sequence[str]) -> Column:
    return F.array(*[F.col(quote_name(c)).cast("double") for c in columns]).cast("array<double>")


def vector_metadata(numeric_width: int, arities: Sequence[int], names: Sequence[str] | None = None) -> dict:
    """ML attributes of a vector: numeric slots first, then nominal slots with their arities."""
    names = list(names) if names is not None else [f"c{i}" for i in range(len(arities))]
    attrs: dict = {}
    if numeric_width:
        attrs["numeric"] = [{"idx": i, "name": f"n{i}"} for i in range(numeric_width)]
    if arities:
        attrs["nominal"] = [
            {"idx": numeric_width + i, "name": names[i], "num_vals": int(a)} for i, a in enumerate(arities)
        ]
    return {"ml_attr": {"attrs": attrs, "num_attrs": numeric_width + len(arities)}}


def array_metadata(arities: Sequence[int], names: Sequence[str] | None = None) -> dict:
    """Nominal attributes of a categorical index array, slot by slot."""
    return vector_metadata(0, arities, names)


def categorical_arities(field_metadata: dict) -> list[int]:
    """Arities stored in the metadata of a categorical array or vector column."""
    attrs = field_metadata.get("ml_attr", {}).get("attrs", {})
    nominal = sorted(attrs.get("nominal", []), key=lambda a: a["idx"])
    return [int(a["num_vals"]) for a in nominal]


def assemble(
    df: DataFrame,
    numeric: str,
    categorical: str,
    arities: Sequence[int],
    output: str = "features",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Add a dense vector of ``numeric`` followed by ``categorical``, with nominal slot metadata.

    The numeric width comes from the first row; every row must match the
    widths or the job fails.
    """
    first = df.select(F.size(numeric).alias("a"), F.size(categorical).alias("b")).first()
    wn, wc = (first["a"], first["b"]) if first is not None else (0, len(arities))
    if wc != len(arities):
        raise ValueError(f"categorical width {wc} does not match {len(arities)} arities")
    checked = F.when(
        (F.size(numeric) == wn) & (F.size(categorical) == wc), F.concat(F.col(numeric), F.col(categorical))
    ).otherwise(F.raise_error(F.lit("feature arrays of unexpected width")))
    meta = vector_metadata(wn, arities, names)
    return df.withColumn(output, array_to_vector(checked).alias(output, metadata=meta))


class FeatureAssembler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Builds ``label`` and a ``features`` vector from cleaned DEC_ and indexed columns."""

    numericCols = Param(Params._dummy(), "numericCols", "numeric columns", typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "index columns", typeConverter=TypeConverters.toListString)
    arities = Param(Params._dummy(), "arities", "categories per index column, unseen included", typeConverter=TypeConverters.toListInt)
    labelInput = Param(Params._dummy(), "labelInput", "text label column; empty when scoring", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, arities=None, labelInput="target"):
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[], arities=[], labelInput="target")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        num = self.getOrDefault(self.numericCols)
        cat = self.getOrDefault(self.categoricalCols)
        ar = self.getOrDefault(self.arities)
        meta = vector_metadata(len(num), ar, cat)
        vec = array_to_vector(F.concat(numeric_array(num), index_array(cat))).alias("features", metadata=meta)
        extra = []
        lab = self.getOrDefault(self.labelInput)
        if lab and lab in dataset.columns:
            extra.append(label_value(lab).alias("label"))
        return dataset.select("*", *extra, vec)
