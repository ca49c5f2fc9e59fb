"""A positive-versus-rest multilayer perceptron over each post's mean word vector. Word order is ignored."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodtide.ml.embeddings import EMBEDDING_DIM, embed_posts, fit_word_vectors
from moodtide.ml.persistence import get_model_folder, replacing_model
from moodtide.ml.splits import SEED, TRAIN, filter_split
from moodtide.scaling.workspace import truncate_lineage

HIDDEN_UNITS = 100


@dataclass(frozen=True)
class PerceptronModel:
    """A word vector table and the network that classifies the mean-pooled vectors."""

    vectors: DataFrame
    network: PipelineModel

    @classmethod
    def fit_and_score(
        cls, examples: DataFrame, max_iter: int = 20
    ) -> tuple["PerceptronModel", DataFrame]:
        """Fit on the training split of rows with ``words`` and a 0/1 ``label``, then add ``probability`` to all rows.

        Embeddings are computed once for both steps. The network has no weight regularization, so it relies on a low
        ``max_iter`` to avoid overfitting noisy labels.
        """
        vectors = truncate_lineage(fit_word_vectors(filter_split(examples, TRAIN)))
        embedded_df = truncate_lineage(_with_embedding_vector(examples, vectors))
        stages = [
            StandardScaler(inputCol="embedding", outputCol="features", withMean=True),
            MultilayerPerceptronClassifier(
                layers=[EMBEDDING_DIM, HIDDEN_UNITS, 2], maxIter=max_iter, seed=SEED
            ),
        ]
        model = cls(
            vectors, Pipeline(stages=stages).fit(filter_split(embedded_df, TRAIN))
        )
        return model, model._scored(embedded_df, examples.columns)

    def with_probability(self, tokenized_df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability`` for each row's ``words``."""
        return self._scored(
            _with_embedding_vector(tokenized_df, self.vectors), tokenized_df.columns
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the network and word vectors, replacing any existing model at ``path``."""
        with replacing_model(spark, path) as folder:
            self.network.save(folder)
            self.vectors.write.parquet(f"{folder}/word_vectors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PerceptronModel":
        """Load a model written by ``save``."""
        folder = get_model_folder(spark, path)
        return cls(
            spark.read.parquet(f"{folder}/word_vectors"), PipelineModel.load(folder)
        )

    def _scored(self, embedded_df: DataFrame, columns: list[str]) -> DataFrame:
        probability = vector_to_array(col("probability"))[1].alias("probability")
        return self.network.transform(embedded_df).select(*columns, probability)


def _with_embedding_vector(tokenized_df: DataFrame, vectors: DataFrame) -> DataFrame:
    return embed_posts(tokenized_df, vectors).withColumn(
        "embedding", array_to_vector(col("embedding"))
    )
