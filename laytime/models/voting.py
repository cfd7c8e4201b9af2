"""K-nearest neighbours classification of shipments."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from laytime.operators.groups import look_up
from laytime.operators.neighbours import NeighbourIndex
from laytime.session import materialize


@dataclass(frozen=True)
class KNeighboursModel:
    """A nearest-neighbour index of the training rows, with their labels."""

    index: NeighbourIndex
    labels: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``neighbour_ids`` and ``probability``, the fraction of them delayed. Shipment ids must be unique."""
        neighbours = materialize(self.index.search(df))
        votes = (
            look_up(neighbours, self.labels, ["neighbour_id"], spread_by="shipment_id")
            .groupBy("shipment_id")
            .agg(
                expr(
                    "sort_array(collect_list(struct(rank, neighbour_id))).neighbour_id AS neighbour_ids"
                ),
                expr("avg(vote) AS probability"),
            )
        )
        return df.join(votes, "shipment_id")


@dataclass(frozen=True)
class KNeighboursClassifier:
    """A k-nearest neighbours classifier with unweighted voting."""

    neighbours: int = 5

    def fit(self, train: DataFrame) -> KNeighboursModel:
        """Build a nearest-neighbour index of the training rows."""
        labels = train.selectExpr("shipment_id AS neighbour_id", "delayed AS vote")
        return KNeighboursModel(NeighbourIndex.build(train, self.neighbours), labels)
