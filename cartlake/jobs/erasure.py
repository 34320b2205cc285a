"""Erase users' personal data from every layer while preserving their sales and ratings in aggregates."""

import hashlib
import json
import re
from collections.abc import Callable
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    from_json,
    isnotnull,
    lit,
    md5,
    nullif,
    raise_error,
    regexp_extract_all,
    transform,
    unhex,
    when,
)

from cartlake.functions.json_values import JSON_PARSE_OPTIONS, is_json_object
from cartlake.functions.masking import digest, is_non_empty_digest
from cartlake.operators.joins import null_safe_join
from cartlake.schemas import EMAIL_MASKED, ENTITIES
from cartlake.session import run_concurrently
from cartlake.sources import files, scratch, tables
from cartlake.sources.landing import GZIP_WRITE_OPTIONS

ANONYMOUS_USER_ID = -1

_LAYERS = ("landing", "bronze", "silver", "gold")
_STAGING_DIR = "_erasing"
_WAS_GZIPPED = "_WAS_GZIPPED"
_MAX_CONCURRENT_FOLDERS = 16
_PII_SCHEMA = "id STRING, userId STRING, email STRING, reviews ARRAY<STRING>"
# Patterns that extract ids and email addresses from unparseable text.
_ANY_ID = r'"(?:id|userId)"\s*:\s*"?(-?\d+)'
_ANY_ADDRESS = r'"(?:email|reviewerEmail)"\s*:\s*"([^"]*)'


class _ErasureTarget(NamedTuple):
    """A data folder and the staging path for its rewrite. It holds JSON Lines if `entity` is set, else Parquet."""

    path: str
    copy: str
    layer: str
    entity: str | None

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        if self.entity:
            return spark.read.text(path).select(
                col("value").alias("document"), lit(self.entity).alias("entity")
            )
        return spark.read.option("mergeSchema", True).parquet(path)

    def write(self, rows: DataFrame, path: str, dense: bool) -> None:
        if self.entity:
            rows.select("document").write.mode("overwrite").options(
                **GZIP_WRITE_OPTIONS if dense else {}
            ).text(path)
        else:
            tables.write_table(
                rows, path, "overwrite", tables.ZSTD if dense else tables.SNAPPY
            )

    def put_copy_in_place(self, spark: SparkSession) -> None:
        """Overwrite the folder with its staged copy, preserving the original compression of JSON Lines.

        A marker in the staged copy records gzip compression, since an interrupted write may leave the folder empty.
        """
        gzip_marker = files.join(self.copy, _WAS_GZIPPED)
        if self.entity and any(
            name.endswith(".gz") for name in files.names(spark, self.path)
        ):
            files.touch(spark, gzip_marker)
        high_compression = (
            files.exists(spark, gzip_marker) if self.entity else self.layer != "bronze"
        )
        self.write(self.read(spark, self.copy), self.path, high_compression)


def erase_users(lake_root: str, user_ids: DataFrame) -> list[str]:
    """Erase the users in the `user_id` column from every folder in the lake and return the rewritten paths.

    Their user documents and rows are deleted, and their carts are reassigned to user id -1. The reviewer name and
    email are nulled on reviews that match any of their addresses, current or from any stored run. Quarantined text
    that references them is nulled.

    Only folders that contain their data are rewritten, each from a complete staged copy. If the job is interrupted,
    rerun it before any other job: it starts by restoring from the staged copies. User records that hold email
    addresses are deleted last, so a rerun can still match the reviews.
    """
    spark = user_ids.sparkSession
    root = files.qualify_path(spark, lake_root)
    staged_folders = _folders(spark, root, below=files.join(root, _STAGING_DIR))
    for folder in staged_folders:
        if tables.is_write_complete(spark, folder.copy):
            folder.put_copy_in_place(spark)

    folders = _folders(spark, root, below=root)
    paths = {folder.path for folder in folders}
    if nested := [
        path
        for path in paths
        if paths.intersection(accumulate(path.split("/")[:-1], "{}/{}".format))
    ]:
        raise ValueError(
            f"{min(nested)} lies inside another folder of data; compact them before erasing"
        )
    folder_dfs = dict(
        zip(
            folders,
            _map_folders_in_parallel(spark, folders, lambda f: f.read(spark, f.path)),
        )
    )
    ids = scratch.materialize(
        user_ids.select(col("user_id").cast("bigint").alias("_key")).dropna().distinct()
    )
    email_hashes = scratch.materialize(_addresses(spark, folder_dfs, ids))

    def rewrite_folder(folder: _ErasureTarget, keep_users: bool) -> bool:
        erased_df = _apply_erasure(folder_dfs[folder], ids, email_hashes, keep_users)
        if (
            folder not in staged_folders
            and erased_df.filter("_gone OR _changed").isEmpty()
        ):
            return False
        folder.write(
            erased_df.filter("NOT _gone").select(*folder_dfs[folder].columns),
            folder.copy,
            dense=True,
        )
        folder.put_copy_in_place(spark)
        # Delete the success marker first so that a partially deleted copy is never restored.
        files.delete_folder(spark, files.join(folder.copy, tables.SUCCESS_MARKER))
        files.delete_folder(spark, folder.copy)
        folder_dfs[folder] = folder.read(spark, folder.path)
        return True

    user_folders = [
        folder
        for folder in folders
        if folder.entity == "users" or _is_user_table(folder_dfs[folder])
    ]
    mixed_folders = [
        folder
        for folder in folders
        if not folder.entity and "document" in folder_dfs[folder].columns
    ]
    changed_paths = set()
    for targets, keep_users in (
        (list(folder_dfs.keys() - user_folders), True),
        (user_folders + mixed_folders, False),
    ):
        results = _map_folders_in_parallel(
            spark, targets, partial(rewrite_folder, keep_users=keep_users)
        )
        changed_paths.update(
            folder.path for folder, rewritten in zip(targets, results) if rewritten
        )
    return sorted(changed_paths)


def _folders(spark: SparkSession, root: str, below: str) -> list[_ErasureTarget]:
    def to_target(path: str) -> _ErasureTarget:
        layer, name, *_ = parts = [*path.removeprefix(f"{below}/").split("/"), ""]
        entity = name if layer == "landing" and name in ENTITIES else None
        return _ErasureTarget(
            files.join(root, *parts[:-1]),
            files.join(root, _STAGING_DIR, *parts[:-1]),
            layer,
            entity,
        )

    return [
        to_target(path)
        for layer in _LAYERS
        for path in files.list_data_folders(spark, files.join(below, layer))
    ]


def _map_folders_in_parallel(
    spark: SparkSession, folders: list[_ErasureTarget], action: Callable
) -> list:
    batches = (
        folders[i : i + _MAX_CONCURRENT_FOLDERS]
        for i in range(0, len(folders), _MAX_CONCURRENT_FOLDERS)
    )
    return [
        result
        for batch in batches
        for result in run_concurrently(spark, *(partial(action, f) for f in batch))
    ]


def _is_user_table(rows: DataFrame) -> bool:
    return "user_id" in rows.columns and "cart_id" not in rows.columns


def _extract_pii_field(name: str) -> Column:
    return from_json("document", _PII_SCHEMA, JSON_PARSE_OPTIONS)[name]


def _parse_id(text: Column) -> Column:
    return text.try_cast("decimal(38, 0)").try_cast("bigint")


def _addresses(
    spark: SparkSession, folder_dfs: dict[_ErasureTarget, DataFrame], ids: DataFrame
) -> DataFrame:
    """Return the distinct hashes of the users' non-empty email addresses across all folders."""
    email_dfs = [tables.empty_table(spark, "_key BIGINT, address STRING")]
    for df in folder_dfs.values():
        if "email_address" in df.columns:
            email_dfs.append(df.select("user_id", "email_address"))
        elif "document" in df.columns:
            email_dfs.append(
                df.filter("entity = 'users'").select(
                    _parse_id(_extract_pii_field("id")),
                    digest(_extract_pii_field("email")),
                )
            )
    matched_df = reduce(DataFrame.union, email_dfs).join(ids, "_key", "left_semi")
    return (
        matched_df.filter(is_non_empty_digest("address"))
        .select(col("address").alias("_key"))
        .distinct()
    )


def _with_match_flag(
    rows: DataFrame, name: str, value: Column, keys_df: DataFrame
) -> DataFrame:
    """Add a boolean column `name` that indicates whether `value` matches a key in `keys_df`."""
    joined_df = null_safe_join(
        rows.withColumn("_key", value),
        keys_df.withColumn(name, lit(True)),
        ["_key"],
        "left",
    )
    return joined_df.withColumn(name, isnotnull(name)).drop("_key")


def _with_matched_values(
    rows: DataFrame, name: str, text: str, values: Column, keys_df: DataFrame
) -> DataFrame:
    """Add an array column `name` of the `values` from `text` that match a key in `keys_df`, or null if none match."""
    hashed_df = rows.withColumn("_text", unhex(md5(text)))
    matched_df = null_safe_join(
        hashed_df.select("_text", explode(values).alias("_key")),
        keys_df,
        ["_key"],
        "left_semi",
    )
    # Materialize the matches so Spark knows their size and can broadcast a small result instead of shuffling the text.
    lookup_df = scratch.materialize(
        matched_df.groupBy("_text").agg(collect_set("_key").alias(name)), tables.ZSTD
    )
    return null_safe_join(hashed_df, lookup_df, ["_text"], "left")


def _apply_erasure(
    rows: DataFrame, ids: DataFrame, email_hashes: DataFrame, keep_users: bool
) -> DataFrame:
    """Anonymise rows and flag deletes (`_gone`) and updates (`_changed`), inferring the table type from its columns."""
    columns = rows.columns
    is_changed = col("_changed")
    if _is_user_table(rows):
        return _with_match_flag(rows, "_gone", col("user_id"), ids).withColumn(
            "_changed", lit(False)
        )
    if "document" in columns:
        return _apply_document_erasure(rows, ids, email_hashes, keep_users)

    rows = rows.withColumn("_gone", lit(False))
    if "user_id" in columns:
        sales = _with_match_flag(
            rows, "_changed", nullif("user_id", lit(ANONYMOUS_USER_ID)), ids
        )
        return sales.withColumn(
            "user_id", when(is_changed, ANONYMOUS_USER_ID).otherwise(col("user_id"))
        )
    if "reviewer_email" in columns:
        is_masked = col(EMAIL_MASKED) if EMAIL_MASKED in columns else lit(False)
        email_hash = when(is_masked, col("reviewer_email")).otherwise(
            digest("reviewer_email")
        )
        redacted_columns = {
            name: when(~is_changed, col(name))
            for name in ("reviewer_name", "reviewer_email")
        }
        return _with_match_flag(rows, "_changed", email_hash, email_hashes).withColumns(
            redacted_columns
        )
    if text := next(
        (name for name in ("unusable_text", "body") if name in columns), None
    ):
        rows = _with_matched_values(
            rows,
            "_ids",
            text,
            transform(regexp_extract_all(text, lit(_ANY_ID)), _parse_id),
            ids,
        )
        extracted_hashes = transform(
            regexp_extract_all(text, lit(_ANY_ADDRESS)), digest
        )
        rows = _with_matched_values(
            rows, "_addresses", text, extracted_hashes, email_hashes
        )
        flagged_df = rows.withColumn(
            "_changed", isnotnull("_ids") | isnotnull("_addresses")
        )
        return flagged_df.withColumn(text, when(~is_changed, col(text)))
    return rows.withColumn("_changed", lit(False))


def _apply_document_erasure(
    rows: DataFrame, ids: DataFrame, email_hashes: DataFrame, keep_users: bool
) -> DataFrame:
    is_user, is_cart, is_product = (
        col("entity") == entity for entity in ("users", "carts", "products")
    )
    is_valid_line = is_json_object("document") | ~col("document").rlike(r"\S")
    user_id = when(is_user, _extract_pii_field("id")).when(
        is_cart, _extract_pii_field("userId")
    )
    format_error = raise_error(
        "landing holds text that is not JSON Lines; compact it before erasing"
    )

    def hash_reviewer_email(review: Column) -> Column:
        return digest(
            from_json(review, "reviewerEmail STRING", JSON_PARSE_OPTIONS)[
                "reviewerEmail"
            ]
        )

    reviewer_hashes = transform(_extract_pii_field("reviews"), hash_reviewer_email)
    # Only products have reviews, so exclude carts and users from the shuffle that matches reviewers.
    products = _with_matched_values(
        rows.filter(is_product), "_authors", "document", reviewer_hashes, email_hashes
    )
    rows = products.unionByName(
        rows.filter(~is_product.eqNullSafe(True)), allowMissingColumns=True
    )
    rows = _with_match_flag(
        rows,
        "_theirs",
        when(is_valid_line, _parse_id(user_id)).otherwise(format_error),
        ids,
    )
    is_changed = (col("_theirs") & is_cart) | isnotnull("_authors")
    anonymised = _make_document_anonymiser()(
        when(is_changed, col("document")), "_authors"
    )
    is_deleted = col("_theirs") & is_user & lit(not keep_users)
    return rows.withColumns(
        {
            "_gone": is_deleted,
            "_changed": is_changed,
            "document": coalesce(anonymised, "document"),
        }
    )


def _make_document_anonymiser():
    """Return an Arrow UDF that anonymises product and cart documents.

    It nulls the name and email on product reviews that match `reviewer_hashes`. Given no hashes, it treats the
    document as a cart and anonymises its user id. All other fields are preserved.

    The UDF is a closure and is serialised by value, so executors do not need to import this package.
    """

    def anonymise(text: str, reviewer_hashes: list[str] | None) -> str:
        # Round-trip floats as sentinel-prefixed strings to preserve their exact digits.
        sentinel = hashlib.sha256(text.encode()).hexdigest()
        document = json.loads(text, parse_float=lambda digits: sentinel + digits)
        if not reviewer_hashes:
            document["userId"] = ANONYMOUS_USER_ID
        for review in document["reviews"] if reviewer_hashes else []:
            email = review.get("reviewerEmail") if isinstance(review, dict) else None
            if (
                isinstance(email, str)
                and hashlib.sha256(email.encode(errors="replace")).hexdigest()
                in reviewer_hashes
            ):
                review.update(reviewerName=None, reviewerEmail=None)
        return re.sub(
            r'"\x00([^"]*)"',
            r"\1",
            json.dumps(document, separators=",:").replace(sentinel, "\x00"),
        )

    @arrow_udf("string")
    def anonymise_documents(texts: pa.Array, reviewer_hashes: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), reviewer_hashes.to_pylist())
        return pa.array(
            [text and anonymise(text, hashes) for text, hashes in pairs], pa.string()
        )

    return anonymise_documents
