"""Sentence classes from a trained text model instead of the lexicon.

Two kinds of model plug in:

* a Spark ML ``PipelineModel`` whose input is the ``tokens`` column and whose
  ``prediction`` is the class 0..4 (see :func:`train_sentence_model`);
* any batch callable ``predict(pandas.Series[str]) -> sequence of int``, run
  through an iterator pandas UDF so a model loads once per task and sees Arrow
  batches, never single rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def train_sentence_model(labelled: DataFrame, label_col: str = "label",
                         num_features: int = 1 << 18, max_iter: int = 50,
                         reg_param: float = 0.0) -> PipelineModel:
    """Fits hashed term frequencies, IDF and multinomial logistic regression."""
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label_col, family="multinomial",
                           maxIter=max_iter, regParam=reg_param),
    ])
    return pipeline.fit(labelled.withColumn(label_col, F.col(label_col).cast("double")))


def classify_sentences_model(sentences: DataFrame, model: PipelineModel | Callable,
                             sentence_col: str = "sentence") -> DataFrame:
    """Adds ``sentence_class`` (0..4) predicted by ``model``."""
    if isinstance(model, PipelineModel):
        predicted = model.transform(sentences)
        cls = F.least(F.lit(4), F.greatest(F.lit(0), F.col("prediction").cast("int")))
        return predicted.withColumn("sentence_class", cls).select(*sentences.columns,
                                                                  "sentence_class")

    @F.pandas_udf("int")
    def _predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = pd.Series(list(model(texts)), index=texts.index)
            yield values.clip(0, 4).astype("int32")

    return sentences.withColumn("sentence_class", _predict(F.col(sentence_col)))
