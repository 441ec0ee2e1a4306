"""Score text quality with a small MLP over pooled random-indexing word vectors."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from reelyard.functions.python import apply_arrow_udf
from reelyard.llm.network import MultilayerPerceptron
from reelyard.llm.rows import row_as_struct
from reelyard.llm.sampling import sample_labelled_texts
from reelyard.llm.word_vectors import WordVectors
from reelyard.llm.words import slice_texts
from reelyard.operators.sizing import ensure_parallelism


@dataclass(frozen=True)
class QualityClassifier:
    """A binary text quality classifier.

    The model is serialized to every executor. Its size is fixed by the shape of the word vectors: 8 MB by default.
    """

    vectors: WordVectors
    network: MultilayerPerceptron

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_examples: int = 20_000,
    ) -> Self:
        """Train word vectors on all ``documents``, and the network on at most ``max_examples`` labelled documents.

        ``labels`` has a ``doc_id`` and a 0/1 column named by ``label``. Null labels are ignored, duplicate labels
        are averaged, and identical texts are deduplicated. Unless both classes are present, every text gets the
        same score.
        """
        vectors = WordVectors.learn(documents)

        def embed_texts(texts: pa.Array) -> pa.Array:
            embeddings = np.concatenate(list(map(vectors.pool, slice_texts(texts))))
            return pa.ListArray.from_arrays(
                np.arange(len(embeddings) + 1) * embeddings.shape[1], embeddings.ravel()
            )

        examples = sample_labelled_texts(
            documents, labels, [label], max_examples
        ).select(
            xxhash64("text", "labels").alias("draw"),
            apply_arrow_udf(embed_texts, "array<float>", "text").alias("inputs"),
            col("labels")[0].alias("label"),
        )
        training_data = examples.toArrow().sort_by("draw")
        inputs = (
            training_data["inputs"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, vectors.pooled_size)
        )
        return cls(
            vectors, MultilayerPerceptron.fit(inputs, training_data["label"].to_numpy())
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1 for the full ``text``, and ``predicted``, 1 if ``score >= 0.5``.

        The score depends only on the text. A null text is scored as an empty string, whose pooled vector is zero.
        Duplicate rows are kept, existing columns with the output names are overwritten, and empty input produces
        empty output.
        """
        vectors, network = self.vectors, self.network

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            embeddings = map(vectors.pool, slice_texts(texts))
            return pa.array(
                np.concatenate(list(map(network.probabilities, embeddings))),
                pa.float64(),
            )

        rows = ensure_parallelism(
            documents.select(row_as_struct(documents, ["score", "predicted"]))
        )
        scored = rows.withColumn(
            "score", apply_arrow_udf(predict_probabilities, "double", "row.text")
        )
        return scored.selectExpr("row.*", "score", "int(score >= 0.5) AS predicted")
