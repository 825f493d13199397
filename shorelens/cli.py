"""Command-line interface. Run `python -m shorelens`, or `spark-submit shorelens/__main__.py` on a cluster."""

import argparse
import json
import logging
import os
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shorelens.analytics.evaluation import get_ground_truth
from shorelens.functions.jpeg import build_jar
from shorelens.functions.tensors import Preprocessing
from shorelens.jobs.backfill import Backfill
from shorelens.jobs.replay import QuarantineReplay
from shorelens.learning.classifier import train_classifier
from shorelens.models.linear import LinearModel
from shorelens.models.onnx import OnnxModel
from shorelens.operators.detection import Detector
from shorelens.operators.images import filter_events_with_files
from shorelens.operators.routing import DEFAULT_WATCH_LIST
from shorelens.operators.spool import FILE_PATTERN
from shorelens.operators.wire import ALERT_DEFINITION, ALERT_SUBJECT
from shorelens.plans import all_queries
from shorelens.plans.detection import IMAGE_ROOT
from shorelens.plans.inputs import (
    DETECTION_BATCH_BYTES,
    MAX_BATCH_BYTES,
    classified_events,
)
from shorelens.schemas import TABLE_SCHEMAS
from shorelens.session import build_session
from shorelens.sinks.chat import (
    Chat,
    FolderTransport,
    IdempotentFolderTransport,
    TelegramTransport,
    Transport,
)
from shorelens.sinks.search import SearchService
from shorelens.sources.catalog import Catalog
from shorelens.sources.images import ImageFolder, ImageStore, PhotoTable
from shorelens.sources.kafka import KafkaTopics
from shorelens.sources.registry import RegistryTable, SchemaRegistry
from shorelens.sources.spool import SpoolFolders
from shorelens.sources.topics import TableTopics, Topic
from shorelens.storage import feed
from shorelens.storage.folders import Folder
from shorelens.streaming.alerts import AlertCooldownJob, AlertIncidentJob, AlertSurgeJob
from shorelens.streaming.correction_delivery import CorrectionDeliveryJob
from shorelens.streaming.delivery import AlertDeliveryJob
from shorelens.streaming.detection import DetectionOutputs, TopicDetectionJob
from shorelens.streaming.events import (
    CameraRegistryJob,
    EventDeduplicationJob,
    ImageWaitJob,
)
from shorelens.streaming.indexing import SearchIndexJob
from shorelens.streaming.ingest import (
    SpoolIngestJob,
    get_default_topic,
    read_quarantined_uploads,
)
from shorelens.streaming.job import StreamJob
from shorelens.streaming.live_corrections import LiveCorrectionJob, StageFolders
from shorelens.streaming.photos import PhotoImportJob, PhotoIngestJob
from shorelens.streaming.statistics import DetectionMonitorJob, HourlyStatisticsJob
from shorelens.streaming.system import CoastWatch

TOKEN_ENV_VAR = "SHORELENS_CHAT_TOKEN"
TOPIC_BY_TABLE = {
    "event_messages": "events",
    "alert_records": "alerts",
    "tracking_records": "tracking",
}

# Streaming jobs that depend only on their input tables.
MONITORS = {
    "hourly-statistics": (HourlyStatisticsJob, ["tracking_records"]),
    "surges": (AlertSurgeJob, ["alert_records"]),
    "incidents": (AlertIncidentJob, ["alert_records"]),
    "cooldown": (AlertCooldownJob, ["alert_records"]),
    "distinct-events": (EventDeduplicationJob, ["camera_events"]),
    "camera-registry": (CameraRegistryJob, ["camera_events"]),
    "image-wait": (ImageWaitJob, ["camera_events", "image_files"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32} {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.action(SparkSession.getActiveSession() or build_session(), options)


def run_until_shutdown(queries: Sequence[StreamingQuery]) -> None:
    """Block until SIGTERM, SIGINT or a query failure, then stop all queries. Interrupted batches replay on restart."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGTERM, signal.SIGINT)
    }
    try:
        while all(query.isActive for query in queries) and not stop_event.wait(1):
            pass
        for query in queries:
            if error := query.exception():
                raise error
    finally:
        for query in queries:
            query.stop()
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = all_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _cmd_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    spool = SpoolFolders.under(options.spool)
    detector = _detector(spark, options)
    chat_args = _chat(spark, options)
    pipeline = CoastWatch(
        spark,
        spool,
        detector,
        *chat_args,
        options.state,
        _get_search_service(options),
        options.pattern,
    )
    _run_jobs(pipeline.jobs, options)


def _cmd_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    spool = SpoolFolders.under(options.spool)
    topics = _get_topics(spark, options)
    _run_job(
        SpoolIngestJob(
            spark,
            spool,
            options.state,
            topics and topics.events,
            pattern=options.pattern,
        ),
        options,
    )


def _cmd_gather(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.uploads:
        _run_job(
            PhotoIngestJob(spark, options.uploads, options.photo_root, options.state),
            options,
        )
    else:
        _run_job(
            PhotoImportJob(
                _get_catalog(spark, options).stream("image_files", MAX_BATCH_BYTES),
                options.state,
            ),
            options,
        )


def _cmd_replay(spark: SparkSession, options: argparse.Namespace) -> None:
    topic = (
        topics.events
        if (topics := _get_topics(spark, options))
        else get_default_topic(spark, options.ingest)
    )
    unreadable_messages = spark.createDataFrame([], TABLE_SCHEMAS["event_messages"])
    if options.detection:
        unreadable_messages = DetectionOutputs(
            spark, options.detection
        ).unreadable.read()
    replay = QuarantineReplay(spark, options.state, _registry(spark, options), topic)
    replay.admit(read_quarantined_uploads(spark, options.ingest), unreadable_messages)
    replay.run(_get_catalog(spark, options).table("spool_repairs"))
    print(
        f"Published {replay.outbox.read_batch(replay.outbox.last_batch()).count()} events. Still in quarantine:"
    )
    replay.remaining.read().groupBy("reason").count().show()


def _cmd_correct(spark: SparkSession, options: argparse.Namespace) -> None:
    catalog = _get_catalog(spark, options)
    image_store = _get_image_store(spark, options)
    chat_args = _chat(spark, options, IdempotentFolderTransport)
    reviews = catalog.stream("image_reviews")
    job_args = (options.state, _get_search_service(options), options.watch_list)
    if options.stages or options.system:
        stages = (
            StageFolders(*options.stages)
            if options.stages
            else StageFolders.under(options.system)
        )
        _run_job(
            LiveCorrectionJob(reviews, stages, image_store, *chat_args, *job_args),
            options,
        )
    else:
        stored_events = filter_events_with_files(
            classified_events(catalog), catalog.table("image_files")
        )
        _run_job(
            CorrectionDeliveryJob(reviews, image_store, *chat_args, *job_args).load(
                stored_events
            ),
            options,
        )


def _cmd_register_schema(spark: SparkSession, options: argparse.Namespace) -> None:
    if not options.file and options.subject != ALERT_SUBJECT:
        raise SystemExit(
            f"Only {ALERT_SUBJECT} has a built-in schema; name a file for any other subject"
        )
    definition = (
        json.loads(Path(options.file).read_bytes())
        if options.file
        else ALERT_DEFINITION
    )
    print(
        f"{options.subject} version {RegistryTable(spark, options.registry).register(options.subject, definition)}"
    )


def _cmd_detect(spark: SparkSession, options: argparse.Namespace) -> None:
    messages = _get_input_stream(
        spark, options, "event_messages", DETECTION_BATCH_BYTES
    )
    job_kwargs = {
        "remember_verdicts": options.remember_verdicts,
        **_get_output_topics(spark, options),
    }
    registry = _registry(spark, options)
    detector = _detector(spark, options)
    _run_job(
        TopicDetectionJob(messages, registry, detector, options.state, **job_kwargs),
        options,
    )


def _deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    _run_job(
        AlertDeliveryJob(
            _get_input_stream(spark, options, "alert_records"),
            *_chat(spark, options),
            options.state,
        ),
        options,
    )


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    records = _get_input_stream(spark, options, "tracking_records", MAX_BATCH_BYTES)
    _run_job(
        SearchIndexJob(records, options.state, service=_get_search_service(options)),
        options,
    )


def _cmd_monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.name in MONITORS:
        job_class, tables = MONITORS[options.name]
        _run_job(
            job_class(
                *(_get_input_stream(spark, options, table) for table in tables),
                options.state,
            ),
            options,
        )
    elif options.detection:
        outputs = DetectionOutputs(
            spark, options.detection, **_get_output_topics(spark, options)
        )
        _run_job(DetectionMonitorJob(outputs, options.state), options)
    else:
        raise SystemExit(
            "This monitor needs --detection, the state folder of the detector to follow"
        )


def _cmd_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    events = _get_catalog(spark, options).table("camera_events")
    Backfill(spark, options.output).run(events, _detector(spark, options)).groupBy(
        "outcome"
    ).count().show()


def _cmd_train(spark: SparkSession, options: argparse.Namespace) -> None:
    catalog = _get_catalog(spark, options)
    examples = catalog.table("image_files").join(
        get_ground_truth(catalog.table("image_reviews")), "path"
    )
    model, n_train = train_classifier(examples, options.model)
    if model is None:
        raise SystemExit("No decodable photo has been reviewed")
    model.to_table(spark).write.parquet(options.output)
    print(f"Trained {model.name!r} on {n_train} photos of {len(model.labels)} classes")


def _cmd_build_jar(spark: SparkSession, options: argparse.Namespace) -> None:
    jar = build_jar(spark)
    with Path(options.path).open("xb") as file:
        file.write(jar.read_bytes())


def _run_job(job: StreamJob, options: argparse.Namespace) -> None:
    _run_jobs([job], options)


def _run_jobs(jobs: Sequence[StreamJob], options: argparse.Namespace) -> None:
    if options.expire_after is not None:
        jobs = [job.expiring(timedelta(minutes=options.expire_after)) for job in jobs]
    if options.once:
        for job in jobs:
            job.run()
    else:
        run_until_shutdown([job.start(options.interval) for job in jobs])


def _get_catalog(spark: SparkSession, options: argparse.Namespace) -> Catalog:
    if not options.data:
        raise SystemExit("These options need --data, the folder of the stored tables")
    return Catalog(spark, options.data)


def _registry(
    spark: SparkSession, options: argparse.Namespace
) -> Callable[[], SchemaRegistry]:
    return (
        RegistryTable(spark, options.registry)
        if options.registry
        else lambda: _get_catalog(spark, options).registry()
    )


def _get_topics(
    spark: SparkSession, options: argparse.Namespace
) -> KafkaTopics | TableTopics | None:
    if options.kafka:
        kafka_options = {"kafka.bootstrap.servers": options.kafka}
        return KafkaTopics.connect(
            spark,
            options.topics,
            kafka_options,
            _registry(spark, options),
            options.outbox,
        )
    if options.outbox:
        raise SystemExit(
            "--outbox needs --kafka; topic tables keep their messages' ids anyway"
        )
    if options.topic_folder:
        paths = [f"{options.topic_folder}/{name}" for name in options.topics]
        return TableTopics.open(spark, paths, _registry(spark, options), options.framed)
    return None


def _get_output_topics(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, Topic]:
    topics = _get_topics(spark, options)
    return {"alerts": topics.alerts, "tracking": topics.tracking} if topics else {}


def _get_input_stream(
    spark: SparkSession,
    options: argparse.Namespace,
    table: str,
    batch_bytes: int | None = None,
) -> DataFrame | feed.Feed:
    """Stream from the topic configured for `table`, falling back to the stored table."""
    if table in TOPIC_BY_TABLE and (topics := _get_topics(spark, options)):
        topic = getattr(topics, TOPIC_BY_TABLE[table])
        return (
            topic.stream() if options.kafka else topic.stream(options.batch_mib << 20)
        )
    return _get_catalog(spark, options).stream(table, batch_bytes)


def _detector(spark: SparkSession, options: argparse.Namespace) -> Detector:
    if options.onnx:
        preprocessing = Preprocessing(
            *options.size, tuple(options.mean), tuple(options.scale)
        )
        model_kwargs = {
            "preprocessing": preprocessing,
            "output": options.onnx_output,
            "gives_logits": options.logits,
        }
        model = OnnxModel.from_files(spark, *options.onnx, **model_kwargs)
    elif options.models:
        model = LinearModel.from_table(
            spark.read.parquet(options.models), options.model
        )
    else:
        model = _get_catalog(spark, options).model(options.model)
    return Detector(
        _get_image_store(spark, options),
        model,
        options.watch_list,
        options.fail_on_undecodable,
    )


def _get_image_store(spark: SparkSession, options: argparse.Namespace) -> ImageStore:
    if options.photo_table:
        return PhotoTable(spark, options.photo_table)
    return (
        ImageFolder(options.photos, options.photo_root)
        if options.photos
        else _get_catalog(spark, options).images()
    )


def _chat(
    spark: SparkSession,
    options: argparse.Namespace,
    fallback_transport: Callable[[str], Transport] = FolderTransport,
) -> tuple[Chat, Transport]:
    if not options.telegram_chat:
        return Chat("folder", per_second=options.chat_rate), fallback_transport(
            Folder(spark, f"{options.state}/chat").uri
        )
    if TOKEN_ENV_VAR not in os.environ:
        raise SystemExit(f"Set {TOKEN_ENV_VAR} to the bot's token")
    return (
        Chat(options.telegram_chat, os.environ[TOKEN_ENV_VAR], options.chat_rate),
        TelegramTransport(),
    )


def _get_search_service(options: argparse.Namespace) -> SearchService | None:
    return SearchService(options.search_url) if options.search_url else None


def _build_parser() -> argparse.ArgumentParser:
    data, optional_data, spool, streaming, topics, photos, detector, chat, search = (
        argparse.ArgumentParser(add_help=False) for _ in range(9)
    )
    data.add_argument("--data", required=True, help="folder of the stored tables")
    optional_data.add_argument(
        "--data",
        help="folder of the stored tables, if models, photos or schemas come from there",
    )
    spool.add_argument(
        "--spool",
        required=True,
        help="folder whose subfolders are input, finished and error",
    )
    spool.add_argument(
        "--pattern",
        default=FILE_PATTERN,
        help="regular expression for the names of files to take",
    )
    streaming.add_argument(
        "--state", required=True, help="folder for the job's progress and tables"
    )
    streaming.add_argument(
        "--interval", default="1 minute", help="how often to look for input"
    )
    streaming.add_argument(
        "--once", action="store_true", help="work off the present input and stop"
    )
    help_text = "clear the scratch data and superseded tables that this run wrote, so long after their last use"
    streaming.add_argument(
        "--expire-after", type=float, metavar="MINUTES", help=help_text
    )
    topics.add_argument(
        "--registry",
        help="Parquet table of Avro schemas, instead of the table writer_schemas",
    )
    topics.add_argument(
        "--framed",
        action="store_true",
        help="the output topic tables hold Avro values, as on Kafka",
    )
    topics.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="use Kafka topics instead of the stored tables",
    )
    help_text = "with --kafka, one folder for all jobs: events get ids there, by which repeated messages are dropped"
    topics.add_argument("--outbox", help=help_text)
    topics.add_argument(
        "--topic-folder",
        help="use topic tables in this folder instead of the stored tables",
    )
    help_text = "how much of a topic table's backlog to take at a time"
    topics.add_argument(
        "--batch-mib", type=int, default=feed.MAX_BATCH_BYTES >> 20, help=help_text
    )
    topics.add_argument(
        "--topics",
        nargs=3,
        default=KafkaTopics._fields,
        metavar=("EVENTS", "ALERTS", "TRACKING"),
    )
    detector.add_argument(
        "--model",
        default="current",
        help="name of a model in the table classifier_models",
    )
    detector.add_argument(
        "--models",
        help="look for that name in this Parquet table instead, as `train` writes it",
    )
    detector.add_argument(
        "--onnx",
        nargs=2,
        metavar=("NETWORK", "LABELS"),
        help="use this network instead",
    )
    detector.add_argument(
        "--onnx-output", help="name of the network's output, if it is not the first"
    )
    detector.add_argument(
        "--logits", action="store_true", help="the network ends without a softmax"
    )
    default_size = Preprocessing.height, Preprocessing.width
    detector.add_argument(
        "--size",
        nargs=2,
        type=int,
        default=default_size,
        help="height and width of the network's input",
    )
    for name, role in (("mean", "subtracted from"), ("scale", "that then divides")):
        help_text = f"number {role} the network's input, which is from 0 to 255; or three for R, G and B"
        detector.add_argument(
            f"--{name}",
            nargs="+",
            type=float,
            default=[getattr(Preprocessing, name)],
            help=help_text,
        )
    photos.add_argument(
        "--photos", help="folder of photo files, instead of the table image_files"
    )
    photos.add_argument(
        "--photo-root",
        default=IMAGE_ROOT,
        help="the path by which events know that folder",
    )
    photos.add_argument(
        "--photo-table",
        help="the subfolder `photos` of a `gather` job's state, instead of either",
    )
    detector.add_argument(
        "--watch-list",
        nargs="+",
        default=DEFAULT_WATCH_LIST,
        help="labels that raise an alert",
    )
    detector.add_argument(
        "--fail-on-undecodable",
        action="store_true",
        help="stop at a photo that is no whole JPEG",
    )
    chat.add_argument(
        "--telegram-chat",
        help=f"chat id, with the token in {TOKEN_ENV_VAR}; else alerts go to files",
    )
    chat.add_argument(
        "--chat-rate",
        type=float,
        help="the most requests per second, for all senders together",
    )
    search.add_argument(
        "--search-url", help="also post documents to this bulk endpoint"
    )

    parser = argparse.ArgumentParser(
        prog="shorelens",
        description="Classify, route and analyse coastal camera events.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", None, "list the ready-made queries")
    query = add_command("query", _cmd_query, "run a ready-made query", data)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument(
        "--output", help="new Parquet folder for the result, which is otherwise shown"
    )
    add_command(
        "watch",
        _cmd_watch,
        "run the whole system",
        spool,
        optional_data,
        streaming,
        photos,
        detector,
        chat,
        search,
    )
    add_command(
        "ingest",
        _cmd_ingest,
        "publish dropped CSV files as events",
        spool,
        optional_data,
        streaming,
        topics,
    )
    gather = add_command(
        "gather",
        _cmd_gather,
        "store photos in a table indexed by path",
        optional_data,
        streaming,
    )
    gather.add_argument(
        "--uploads",
        help="folder into which the cameras upload, instead of the table image_files",
    )
    gather.add_argument(
        "--photo-root",
        default=IMAGE_ROOT,
        help="the path by which events know that folder",
    )
    detect = add_command(
        "detect",
        _cmd_detect,
        "classify and route the input topic",
        data,
        streaming,
        topics,
        photos,
        detector,
    )
    detect.add_argument(
        "--remember-verdicts",
        action="store_true",
        help="score no path twice; photos must not change",
    )
    add_command(
        "deliver",
        _deliver,
        "send the alerts topic to the chat",
        optional_data,
        streaming,
        topics,
        chat,
    )
    add_command(
        "index",
        _index,
        "load the tracking topic into the search index",
        optional_data,
        streaming,
        topics,
        search,
    )
    monitor = add_command(
        "monitor",
        _cmd_monitor,
        "keep a derived table current",
        optional_data,
        streaming,
        topics,
    )
    monitor.add_argument("name", choices=[*MONITORS, "detections"])
    monitor.add_argument(
        "--detection",
        help="for `detections`: the state folder of the detector to follow",
    )
    replay = add_command(
        "replay",
        _cmd_replay,
        "publish mended quarantined input to the input topic",
        data,
        topics,
    )
    replay.add_argument(
        "--state", required=True, help="folder for the record of what has been replayed"
    )
    replay.add_argument(
        "--ingest",
        required=True,
        help="state folder of the ingest job, whose topic is the default",
    )
    replay.add_argument(
        "--detection",
        help="state folder of the detector, to try its unreadable messages again too",
    )
    correct = add_command(
        "correct",
        _cmd_correct,
        "deliver reviewers' corrections",
        data,
        streaming,
        photos,
        chat,
        search,
    )
    correct.add_argument(
        "--watch-list",
        nargs="+",
        default=DEFAULT_WATCH_LIST,
        help="labels that raise an alert",
    )
    live_source = correct.add_mutually_exclusive_group()
    live_source.add_argument(
        "--system",
        help="correct the events of the `watch` run with this state folder, not stored ones",
    )
    help_text = "the same for three jobs that are joined by topic tables, or by Kafka with --outbox"
    live_source.add_argument(
        "--stages", nargs=3, metavar=("DETECT", "DELIVER", "INDEX"), help=help_text
    )
    register = add_command(
        "register-schema",
        _cmd_register_schema,
        "add a schema version, which running jobs pick up",
    )
    register.add_argument("subject")
    register.add_argument("file", nargs="?", help="an Avro record schema as JSON")
    register.add_argument(
        "--registry", required=True, help="Parquet folder of the schemas"
    )
    backfill = add_command(
        "backfill",
        _cmd_backfill,
        "classify and route the stored events",
        data,
        photos,
        detector,
    )
    backfill.add_argument("--output", required=True, help="folder for the tables")
    train = add_command(
        "train", _cmd_train, "learn a classifier from all reviewed photos", data
    )
    train.add_argument("--model", default="current", help="name for the new model")
    train.add_argument("--output", required=True, help="new Parquet folder for it")
    add_command(
        "build-jar",
        _cmd_build_jar,
        "compile the JPEG decoder for machines without a JDK",
    ).add_argument("path")
    return parser
