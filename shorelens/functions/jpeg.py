"""JPEG decoding in the executor JVMs.

Spark's image data source uses the JDK codec, but only reads files by path. `JpegDecoder.java` exposes the same codec
for binary columns and is compiled on first use. Without a JDK, the jar from `build_jar` must be on the classpath.
"""

import os
import threading
import uuid
import zipfile
from importlib import resources
from pathlib import Path

from pyspark import SparkFiles
from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DECODED_IMAGE_SCHEMA = (
    "struct<height: int, width: int, source_channels: int, pixels: binary>"
)
# Spark's row size limit, minus headroom for a few small columns.
MAX_VALUE_BYTES = (2 << 30) - (1 << 20)

_MAX_HEIGHT = 0xFFFF
_DECODER_SOURCE_FILE = "JpegDecoder.java"
_UDF_CLASSES = {
    "shorelens_decode_jpeg": "shorelens.JpegDecoder$Rows",
    "shorelens_thinly_decode_jpeg": "shorelens.JpegDecoder$ForResize",
}
# Tracked in the session conf, which is cloned along with registered UDFs (e.g. when a streaming query starts).
_REGISTERED_CONF_KEY = "shorelens.jpeg.registered"
_registration_lock = threading.Lock()


def decode_jpeg(
    spark: SparkSession, content_col: str, max_bytes: int = MAX_VALUE_BYTES
) -> Column:
    """Decode a complete JPEG file into a `DECODED_IMAGE_SCHEMA` struct. Return null for any other input.

    Pixels are in row-major order from the top left, three bytes each (R, G, B); grayscale images get three equal
    channels. If the pixel data would exceed `max_bytes`, `pixels` is null; use `decode_rows` to read it in chunks.

    Progressive JPEGs cannot be decoded incrementally. Those whose coefficients exceed 2 GiB (at least 268 million
    pixels) are treated as undecodable, so that an upload cannot crash an executor.
    """
    return _call_java_udf(
        spark,
        f"shorelens_decode_jpeg({content_col}, 0, {_MAX_HEIGHT}, {min(max_bytes, MAX_VALUE_BYTES)})",
    )


def decode_rows(
    spark: SparkSession, content_col: str, start_row: str, end_row: str
) -> Column:
    """Like `decode_jpeg`, but return only the pixel rows from `start_row` up to `end_row`. Later rows are not read."""
    return _call_java_udf(
        spark,
        f"shorelens_decode_jpeg({content_col}, int({start_row}), int({end_row}), {MAX_VALUE_BYTES})",
    )


def decode_for_resize(
    spark: SparkSession, content_col: str, height: int, width: int
) -> Column:
    """Like `decode_jpeg`, but return only the pixels needed to resize to the given size; see `tensors.kept_indexes`."""
    return _call_java_udf(
        spark, f"shorelens_thinly_decode_jpeg({content_col}, {height}, {width})"
    )


def build_jar(spark: SparkSession) -> Path:
    """Compile the decoder against the running Spark version and return the jar path. Only the driver needs a JDK.

    The jar is written under the `SparkFiles` root, so Spark can serve it to executors for the application's lifetime.
    """
    if not _has_compiler(spark):
        raise RuntimeError("Compiling the JPEG decoder needs Spark to run on a JDK")
    jvm = spark._jvm
    build_dir = Path(SparkFiles.getRootDirectory(), f"jpeg-{uuid.uuid4().hex}")
    build_dir.mkdir()
    source_path = build_dir / _DECODER_SOURCE_FILE
    jar_path = build_dir / f"shorelens-{build_dir.name}.jar"
    source_path.write_bytes(
        resources.files(__package__).joinpath(_DECODER_SOURCE_FILE).read_bytes()
    )

    class_path = jvm.System.getProperty("java.class.path").split(os.pathsep)
    dependencies = [
        entry
        for entry in class_path
        if "spark-sql-api" in entry or "scala-library" in entry
    ] or class_path
    options = [
        "-proc:none",
        "-cp",
        os.pathsep.join(dependencies),
        "-d",
        str(build_dir),
        str(source_path),
    ]
    javac_args = spark.sparkContext._gateway.new_array(jvm.String, len(options))
    javac_args[:] = options
    if jvm.com.sun.tools.javac.Main.compile(javac_args) != 0:
        raise RuntimeError(
            f"Could not compile {_DECODER_SOURCE_FILE}; the compiler's messages are on standard error"
        )

    with zipfile.ZipFile(jar_path, "x") as archive:
        for class_file in build_dir.rglob("*.class"):
            archive.write(class_file, class_file.relative_to(build_dir))
    return jar_path


def _call_java_udf(spark: SparkSession, sql_expr: str) -> Column:
    with _registration_lock:
        if spark.conf.get(_REGISTERED_CONF_KEY, None) is None:
            _register_udfs(spark)
            spark.conf.set(_REGISTERED_CONF_KEY, "true")
    return F.expr(sql_expr)


def _register_udfs(spark: SparkSession) -> None:
    if _has_compiler(spark):
        spark.sql(f'ADD JAR "{build_jar(spark).as_uri()}"')
    try:
        for udf_name, java_class in _UDF_CLASSES.items():
            spark.udf.registerJavaFunction(udf_name, java_class, DECODED_IMAGE_SCHEMA)
    except AnalysisException as exc:
        raise RuntimeError(
            "Decoding JPEG needs a JDK, or the jar from `shorelens build-jar` in --jars"
        ) from exc


def _has_compiler(spark: SparkSession) -> bool:
    return spark._jvm.javax.tools.ToolProvider.getSystemJavaCompiler() is not None
