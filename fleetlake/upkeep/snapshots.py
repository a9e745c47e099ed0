"""Extract inline images from the camera table into a separate, deduplicated image table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.sources.lake import Lake


class MissingImageError(RuntimeError):
    """Raised when a ``traffic_slim`` row references an image missing from ``traffic_images``."""


def classify_snapshot() -> Column:
    """Classify ``snapshot`` as ``none``, ``link``, ``inline`` (standard Base64) or ``damaged``."""
    snapshot = F.col("snapshot")
    return (
        F.when(snapshot.isNull() | (snapshot == ""), "none")
        .when(snapshot.startswith("http://") | snapshot.startswith("https://"), "link")
        .when(
            (F.octet_length(snapshot) % 4 == 0)
            & snapshot.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z"),
            "inline",
        )
        .otherwise("damaged")
    )


def extract_snapshots(traffic: DataFrame, lake: Lake) -> DataFrame:
    """Write distinct images to ``traffic_images``, then write and return the ``traffic_slim`` records.

    Slim records replace an inline ``snapshot`` with its ``image_sha256`` and ``image_bytes``. Images
    are written first, and the slim table is committed only after a referential integrity check.
    """
    is_inline = F.col("kind") == "inline"
    classified_df = (
        traffic.withColumn("kind", classify_snapshot())
        .withColumn("image", F.when(is_inline, F.unbase64("snapshot")))
        .withColumn("image_sha256", F.sha2("image", 256))
    )
    # Deduplication starts map-side, so repeated frames from a frozen camera do not skew the shuffle.
    unique_images_df = (
        classified_df.filter(is_inline)
        .select("image_sha256", "image")
        .dropDuplicates(["image_sha256"])
    )
    stored_images_df = lake.table("traffic_images").write(unique_images_df)

    slim_df = classified_df.select(
        *traffic.drop("snapshot").columns,
        "kind",
        F.when(~is_inline, F.col("snapshot")).alias("snapshot"),
        "image_sha256",
        F.octet_length("image").cast("long").alias("image_bytes"),
    )
    table = lake.table("traffic_slim")
    with table.writing() as output_path:
        slim_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(output_path)
        references_df = (
            lake.spark.read.schema(slim_df.schema)
            .parquet(output_path)
            .select("image_sha256")
            .dropna()
            .distinct()
        )
        if missing := references_df.join(
            stored_images_df, "image_sha256", "left_anti"
        ).first():
            raise MissingImageError(missing.image_sha256)
    return table.read(slim_df.schema)
