"""Listing and marker file helpers. They use the Hadoop FileSystem API to support any storage Spark can read."""

from pyspark.sql import DataFrame, SparkSession


def join(root: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([root.rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a folder in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_data_folders(spark: SparkSession, root: str) -> list[str]:
    """List the folders at or below `root` that directly contain a data file visible to Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, root)
    data_folders = []
    pending = [hadoop_path] if fs.exists(hadoop_path) else []
    while pending:
        folder = pending.pop()
        entries = [
            (status.getPath(), status.isDirectory()) for status in fs.listStatus(folder)
        ]
        pending += [path for path, is_folder in entries if is_folder]
        if any(
            not (is_folder or path.getName().startswith(("_", ".")))
            for path, is_folder in entries
        ):
            data_folders.append(folder.toString())
    return sorted(data_folders)


def get_input_files(df: DataFrame) -> DataFrame:
    """Return the input files of `df` as a `file_path` column, without copying the listing out of the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    )
    return paths_df.selectExpr("replace(value, ':///', ':/') AS file_path")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only for temporary folders that the caller named and created in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
