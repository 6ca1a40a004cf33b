"""A persisted table of backbone features, refreshed incrementally from the image folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from pixloom.kernels.backbones import Backbone
from pixloom.operators.manifest import build_manifest
from pixloom.operators.scoring import extract_features
from pixloom.sources.decoding import decode_images, set_aside_undecodable
from pixloom.sources.files import read_files
from pixloom.sources.keyed_table import KeyedTable
from pixloom.storage import materialize

_SCHEMA = "path STRING, modified_at TIMESTAMP_NTZ, label INT, load_no INT, features ARRAY<FLOAT>, problem STRING"
_PATH_HASH_BUCKETS = 1 << 22


class FeatureTable:
    """Image features keyed by path. Undecodable files are also recorded, so they are retried only if they change."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        backbone: Backbone,
        n_buckets: int | None = None,
    ):
        self.table = KeyedTable(spark, path, _SCHEMA, ["path"], n_buckets)
        self.backbone = backbone

    def read(self) -> DataFrame:
        """Return each decoded image's ``path``, ``modified_at``, ``label``, ``features`` and originating ``load_no``."""
        return self.table.read().filter(col("problem").isNull()).drop("problem")

    def refresh(
        self,
        files: DataFrame,
        load_no: int,
        quarantine_dir: str | None = None,
        strict: bool = False,
        root: str = "",
    ) -> None:
        """Extract and upsert features only for images in ``files`` with a new path or modification time.

        If ``files`` is a listing without ``content``, only those files are read from ``root``.
        """
        images = build_manifest(files)
        changed_files = images.select("path", "modified_at", "label")
        if not self.table.is_new():
            version = struct("path", "modified_at").alias("version")
            new_versions = changed_files.select(version, "label").join(
                self.table.read().select(version), "version", "left_anti"
            )
            changed_files = materialize(
                new_versions.select("version.*", "label"), "changed"
            )
            # Broadcast the bounded set of changed hash buckets to drop other buckets' file content at the scan.
            path_bucket = pmod(xxhash64("path"), lit(_PATH_HASH_BUCKETS))
            changed_buckets = broadcast(
                changed_files.select(path_bucket.alias("_class")).distinct()
            )
            candidates = images.join(
                changed_buckets, path_bucket == col("_class"), "left_semi"
            )
            images = candidates.join(changed_files.select("path"), "path", "left_semi")
        images = (
            images.select(*changed_files.columns, "content")
            if "content" in files.columns
            else read_files(changed_files, root)
        )
        features = materialize(
            extract_features(decode_images(images), self.backbone), "features"
        )
        set_aside_undecodable(features, quarantine_dir, strict)
        self.table.upsert(features.withColumn("load_no", lit(load_no)))

    def forget_missing(self, listing: DataFrame) -> None:
        """Delete rows whose path is absent from ``listing``, which must be a complete file listing."""
        self.table.upsert(
            self.table.read().join(listing.select("path"), "path", "left_anti"),
            delete_when=True,
        )
