"""K-means segmentation of clients by service mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.functions.text import trim_to_null
from loadwright.operators.running import with_row_number_by_hash
from loadwright.operators.skew import salted_join
from loadwright.session import create_local_dataframe
from loadwright.workspace import Steps


def segment_clients(log: DataFrame, num_segments: int = 6, seed: int = 0) -> DataFrame:
    """Return each client's `segment` and the number of their log rows that have a service.

    Clients are weighted equally; identical mixes are collapsed into one weighted training point.
    """
    with Steps(log.sparkSession) as steps:
        service_shares = steps.temporary(compute_service_shares(log, steps))
        if service_shares.isEmpty():
            return create_local_dataframe(
                log.sparkSession, [], "client_id string, log_rows long, segment int"
            )
        features = _to_sparse_vector("mix")
        training_points = (
            service_shares.groupBy("mix").count().withColumn("features", features)
        )
        model = KMeans(k=num_segments, weightCol="count", maxIter=100, seed=seed).fit(
            training_points
        )
        predictions = model.transform(service_shares.withColumn("features", features))
        segment = F.col("prediction").alias("segment")
        return steps.lasting(predictions.select("client_id", "log_rows", segment))


def compute_service_shares(log: DataFrame, steps: Steps) -> DataFrame:
    """Compute each client's share of rows per service, as a struct of sparse vector fields."""
    usage = steps.temporary(
        log.groupBy("client_id", F.lower(trim_to_null("service")).alias("service"))
        .count()
        .dropna()
    )
    services = with_row_number_by_hash(
        usage.select("service").distinct(), ["service"], "number"
    )
    services = steps.temporary(services)
    entry = F.struct((F.col("number") - 1).cast("int").alias("index"), "count")
    clients = (
        salted_join(usage, services, ["service"])
        .groupBy("client_id")
        .agg(
            F.sum("count").alias("log_rows"),
            F.sort_array(F.collect_list(entry)).alias("used"),
        )
    )
    mix = F.struct(
        F.lit(services.count()).alias("size"),
        F.col("used.index").alias("indices"),
        F.transform("used.count", lambda count: count / F.col("log_rows")).alias(
            "values"
        ),
    )
    return clients.select("client_id", "log_rows", mix.alias("mix"))


def _to_sparse_vector(column: str) -> Column:
    """Build a sparse vector (VectorUDT type 0) via JSON, as SQL cannot construct one directly."""
    vector_struct = F.struct(F.col(column).withField("type", F.lit(0)).alias("vector"))
    return F.from_json(
        F.to_json(vector_struct), StructType().add("vector", VectorUDT())
    )["vector"]
