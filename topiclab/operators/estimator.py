"""The topic model as a ``pyspark.ml`` Estimator / Model pair.

``TopicClassifier().fit(term_docs)`` trains on a DataFrame of term documents
(``row_key, doc_key, doc_id, labels, terms``); the fitted model's
``transform`` labels any DataFrame with a terms column, keyed by the columns
named in ``keyCols``, and returns ``keys..., prediction, score``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame

from topiclab.operators import bayes
from topiclab.operators import features as feat


class _TopicParams(Params):
    minDF = Param(Params._dummy(), "minDF", "minimum document frequency of a kept term",
                  typeConverter=TypeConverters.toInt)
    smoothing = Param(Params._dummy(), "smoothing", "additive smoothing of class-term sums",
                      typeConverter=TypeConverters.toFloat)
    keyCols = Param(Params._dummy(), "keyCols", "columns identifying a text when labelling",
                    typeConverter=TypeConverters.toListString)

    def __init__(self):
        super().__init__()
        self._setDefault(minDF=feat.DEFAULT_MIN_DF, smoothing=bayes.DEFAULT_SMOOTHING, keyCols=["row_key"])


class TopicClassifier(Estimator, _TopicParams):
    """Multinomial Naive Bayes over tf-idf term weights, stored sparsely."""

    @keyword_only
    def __init__(self, *, minDF: int = feat.DEFAULT_MIN_DF, smoothing: float = bayes.DEFAULT_SMOOTHING,
                 keyCols: list[str] | None = None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "TopicClassifierModel":
        fitted = bayes.fit(dataset, min_df=self.getOrDefault("minDF"),
                           smoothing=self.getOrDefault("smoothing"))
        model = TopicClassifierModel(fitted)
        model._set(keyCols=self.getOrDefault("keyCols"))
        return model


class TopicClassifierModel(Model, _TopicParams):
    """Labels texts with the best class; ``topic_model`` holds the tables."""

    def __init__(self, topic_model: bayes.TopicModel | None = None):
        super().__init__()
        self.topic_model = topic_model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keys = self.getOrDefault("keyCols")
        preds = bayes.best_labels(self.topic_model, dataset, keys, distinct_keys=True)
        return preds.withColumnRenamed("label", "prediction")
