import os
import uuid
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pytest

from shorelens.functions.jpeg import decode_rows
from shorelens.functions.tensors import Preprocessing
from shorelens.jobs.photo_store import PredictionTable, describe_tensors, validate_paths
from shorelens.models.onnx import OnnxModel
from shorelens.operators import images, inference
from shorelens.plans import images as plans
from shorelens.plans.inputs import CUTOFF
from shorelens.schemas import TABLE_SCHEMAS
from shorelens.sources.catalog import Catalog
from shorelens.storage.tables import SnapshotTable
from tests.support import expected, networks
from tests.support.expected import DECODER_TOLERANCE
from tests.support.formats import (
    make_corrupt_oversized_jpeg,
    make_solid_color_jpeg,
    encode_jpeg,
    resize_bilinear,
)
from tests.support.rows import assert_same_rows, read_table, rows_of


def to_pixel_array(image: dict) -> np.ndarray:
    return (
        np.frombuffer(image["pixels"], np.uint8)
        .reshape(image["height"], image["width"], 3)
        .astype(float)
    )


def decode(spark, contents: list[bytes]) -> list[dict | None]:
    files_df = spark.createDataFrame(
        [(content,) for content in contents], "content binary"
    ).coalesce(1)
    return [row["picture"] for row in rows_of(images.with_decoded_image(files_df))]


def test_decoded_pixels_match_reference_within_tolerance(spark, data_dir):
    rows = rows_of(plans.decode_images(spark, data_dir))
    reference = expected.pictures(data_dir)
    assert sorted(row["path"] for row in rows) == sorted(expected.photos(data_dir))
    assert {row["path"] for row in rows if row["decodable"]} == reference.keys()
    errors = np.concatenate(
        [
            abs(to_pixel_array(row) - reference[row["path"]]).ravel()
            for row in rows
            if row["decodable"]
        ]
    )
    assert errors.max() <= 3 and errors.mean() <= 1
    assert {row["source_channels"] for row in rows} == {None, 1, 3}


def test_decodes_subsampled_progressive_and_grayscale_jpegs(spark):
    y, x = np.mgrid[:45, :70]
    rgb = np.stack([200 - x, 60 + y, 30 + x + y], axis=2)
    jpegs = [
        encode_jpeg(spark, rgb),
        encode_jpeg(spark, rgb, progressive=True),
        encode_jpeg(spark, 100 + x),
    ]
    subsampled, progressive, grayscale = decode(spark, jpegs)
    assert (
        abs(to_pixel_array(subsampled) - rgb).mean() < 2
        and abs(to_pixel_array(progressive) - rgb).mean() < 2
    )
    assert (
        grayscale["source_channels"] == 1
        and abs(to_pixel_array(grayscale) - (100 + x)[..., None]).max() < 3
    )


def test_decodes_four_channel_jpegs(spark):
    cmyk = make_solid_color_jpeg(9, 20, [0, 127, 255, 51])
    inverted_cmyk = make_solid_color_jpeg(9, 20, [255, 128, 0, 204], adobe_transform=0)
    for image in decode(
        spark,
        [
            cmyk,
            inverted_cmyk,
            make_solid_color_jpeg(9, 20, [104, 213, 54, 204], adobe_transform=2),
        ],
    ):
        assert (
            image["source_channels"] == 3
            and abs(to_pixel_array(image) - (204, 102, 0)).max() <= 1
        )


def make_photo_df(spark, content: bytes):
    return spark.createDataFrame([("photo", content)], "path string, content binary")


@pytest.mark.parametrize(("side", "has_pixels"), [(11_600, True), (27_000, False)])
def test_large_image_has_null_pixels_only_above_binary_size_limit(
    spark, side, has_pixels
):
    decoded_df = images.with_decoded_image(
        make_photo_df(spark, make_solid_color_jpeg(side, side, [77]))
    )
    summary_df = decoded_df.selectExpr(
        "picture.height", "picture.width", "picture.pixels IS NOT NULL"
    )
    assert summary_df.first() == (side, side, has_pixels)


def test_image_larger_than_heap_gets_same_prediction_as_small_copy(spark, tiny_dir):
    files_df = make_photo_df(spark, make_solid_color_jpeg(27_000, 27_000, [77])).union(
        make_photo_df(spark, make_solid_color_jpeg(8, 8, [77]))
    )
    large, small = (
        inference.classify(files_df, Catalog(spark, tiny_dir).model())
        .drop("content")
        .collect()
    )
    assert (
        large.label_id == small.label_id is not None
        and large.probability == pytest.approx(small.probability, 1e-4)
    )


def test_decode_rows_handles_image_too_large_for_codec_color_conversion(spark):
    files_df = make_photo_df(
        spark, make_solid_color_jpeg(46_400, 46_400, [104, 213, 54])
    )
    pixels = files_df.select(
        decode_rows(spark, "content", "20", "22")["pixels"]
    ).first()[0]
    assert (
        pixels
        == decode(spark, [make_solid_color_jpeg(1, 1, [104, 213, 54])])[0]["pixels"]
        * 2
        * 46_400
    )


@pytest.mark.parametrize("size", [(5, 7), (30, 9), (22, 35), (64, 64)])
def test_partial_decode_yields_same_tensor_as_full_decode(spark, size):
    noise = np.random.default_rng(0).integers(0, 256, (45, 70, 3))
    preprocessing = Preprocessing(*size)
    contents = [
        encode_jpeg(spark, noise),
        encode_jpeg(spark, noise, progressive=True),
        encode_jpeg(spark, noise[..., 0]),
    ]
    contents.append(make_solid_color_jpeg(45, 70, [0, 127, 255, 51]))
    files_df = spark.createDataFrame(
        [(content,) for content in contents], "content binary"
    )
    partial_rows, full_rows = (
        rows_of(
            images.with_tensor(
                images.with_decoded_image(files_df, resize_hint), preprocessing
            )
        )
        for resize_hint in (preprocessing, None)
    )
    for partial, full in zip(partial_rows, full_rows, strict=True):
        assert partial["tensor"] == full["tensor"] and len(
            partial["picture"]["pixels"]
        ) <= 4 * len(partial["tensor"])
        assert (
            abs(
                partial["tensor"]
                - (
                    resize_bilinear(to_pixel_array(full["picture"]), *size) - 117
                ).ravel()
            ).max()
            < 1e-3
        )


@pytest.mark.parametrize(("strip_bytes", "n_strips"), [(1, 45), (2200, 5), (10**6, 1)])
def test_concatenated_strips_equal_full_image(spark, strip_bytes, n_strips):
    jpeg = encode_jpeg(spark, np.random.default_rng(0).integers(0, 256, (45, 70, 3)))
    strips = sorted(
        images.decode_image_strips(
            make_photo_df(spark, jpeg).union(make_photo_df(spark, b"")), strip_bytes
        ).collect()
    )
    assert (
        len(strips) == n_strips
        and b"".join(row.pixels for row in strips) == decode(spark, [jpeg])[0]["pixels"]
    )


def test_preprocessing_supports_per_channel_mean_and_scale(spark):
    frames_df = spark.createDataFrame(
        [(1, 1, 1, [10, 20, 30])], TABLE_SCHEMAS["pixel_frames"]
    )
    preprocessing = Preprocessing(1, 2, mean=(0, 10, 0), scale=(1, 2, 10))
    assert (
        images.with_tensor(images.filter_valid_frames(frames_df), preprocessing)
        .first()
        .tensor
        == [10, 5, 3] * 2
    )


def test_embedded_icc_profile_is_ignored(spark):
    jpeg = encode_jpeg(spark, np.full((8, 8, 3), (200, 100, 50)))
    awt_color = spark._jvm.java.awt.color
    profile = (
        b"ICC_PROFILE\0\1\1"
        + awt_color.ICC_Profile.getInstance(
            awt_color.ColorSpace.CS_LINEAR_RGB
        ).getData()
    )
    segment = b"\xff\xe2" + (len(profile) + 2).to_bytes(2) + profile
    without_profile, with_profile = decode(
        spark, [jpeg, jpeg[:20] + segment + jpeg[20:]]
    )
    assert without_profile == with_profile


def test_corrupt_files_decode_to_null_without_affecting_later_rows(spark):
    jpeg = encode_jpeg(spark, np.full((8, 8, 3), (200, 100, 50)))
    size_offset = jpeg.index(b"\xff\xc0") + 5
    # Synthetic bad inputs: other formats, truncated files, markers with no image data, and a header declaring
    # 65,000 x 65,000 pixels.
    corrupt = [
        None,
        b"",
        b"text",
        encode_jpeg(spark, np.zeros((8, 8)), kind="png"),
        jpeg[:-2],
        b"\xff\xd8\xff\xd9",
    ]
    corrupt += [
        b"\xff\xd8 no image \xff\xd9",
        jpeg[:size_offset] + b"\xfd\xe8\xfd\xe8" + jpeg[size_offset + 4 :],
    ]
    corrupt.append(
        encode_jpeg(spark, np.arange(64 * 64).reshape(64, 64))[:-200] + b"\xff\xd9"
    )
    corrupt += [
        make_corrupt_oversized_jpeg(side, samples)
        for side in (26_000, 30_000)
        for samples in ([77], [77] * 3, [77] * 4)
    ]
    corrupt.append(
        corrupt[7][:2] + (b"\xff\xfe\xff\xff" + bytes(0xFFFD)) * 80 + corrupt[7][2:]
    )
    first, *corrupt_results, last = decode(spark, [jpeg, *corrupt, jpeg])
    assert corrupt_results == [None] * len(corrupt)
    assert first == last and to_pixel_array(first)[0, 0].tolist() == [200, 100, 50]


@pytest.mark.parametrize(
    ("row", "wanted"),
    [([0, 100], [0, 50, 100, 100]), ([0, 10, 20, 30], [0, 20]), ([0, 10, 20], [0, 15])],
)
def test_with_tensor_applies_configured_size_mean_and_scale(spark, row, wanted):
    frames_df = spark.createDataFrame(
        [(1, 1, len(row), np.repeat(row, 3).tolist())], TABLE_SCHEMAS["pixel_frames"]
    )
    preprocessing = Preprocessing(2, len(wanted), mean=10, scale=2)
    tensor = (
        images.with_tensor(images.filter_valid_frames(frames_df), preprocessing)
        .first()
        .tensor
    )
    assert tensor == np.repeat([(value - 10) / 2 for value in wanted * 2], 3).tolist()


def test_resize_images_matches_reference(spark, data_dir):
    expected_rows = []
    for frame in read_table(data_dir, "pixel_frames"):
        height = frame["height"]
        width = frame["width"]
        pixels = frame["pixels"] or [None]
        if (
            min(height, width) <= 0
            or len(pixels) != 3 * height * width
            or None in pixels
        ):
            continue
        for channel, plane in enumerate(
            resize_bilinear(np.reshape(pixels, (height, width, 3))).transpose(2, 0, 1)
        ):
            stats = {
                "mean_value": plane.mean(),
                "mean_square": np.square(plane).mean(),
                "x_moment": (plane * np.arange(224)).mean(),
                "y_moment": (plane.T * np.arange(224)).mean(),
                "probe_value": plane[131, 101],
            }
            expected_rows.append(
                {"frame_id": frame["frame_id"], "channel": channel, **stats}
            )
    assert_same_rows(
        plans.resize_images(spark, data_dir), expected_rows, tolerance=1e-6
    )


def test_preprocess_images_matches_reference(spark, data_dir):
    rows = {
        (row["path"], row["channel"]): row
        for row in rows_of(plans.preprocess_images(spark, data_dir))
    }
    assert len(rows) == 3 * len(expected.pictures(data_dir))
    for path, pixels in expected.pictures(data_dir).items():
        for channel, plane in enumerate(
            resize_bilinear(pixels).transpose(2, 0, 1) - 117
        ):
            row = rows[path, channel]
            assert (
                row["n_values"] == 224 * 224
                and abs(row["mean_value"] - plane.mean()) <= 1
            )
            actual = np.array([row["min_value"], row["max_value"], *row["diagonal"]])
            assert (
                abs(actual - [plane.min(), plane.max(), *plane.diagonal()]).max() <= 3
            )
            assert (
                -117 <= row["min_value"] <= row["mean_value"] <= row["max_value"] <= 138
            )


def test_undecodable_files_and_paths_outside_root_are_written_to_rejects(
    spark, awkward_dir, tmp_path
):
    catalog = Catalog(spark, awkward_dir)
    rejects = SnapshotTable(spark, str(tmp_path))
    describe_tensors(catalog.table("image_files"), Preprocessing(8, 8), rejects)
    undecodable = (
        expected.photos(awkward_dir).keys() - expected.pictures(awkward_dir).keys()
    )
    assert_same_rows(
        rejects.read(),
        [{"path": path, "reason": "undecodable"} for path in undecodable],
    )

    disallowed_df = validate_paths(
        catalog.table("camera_events"), "/srv/shots", rejects
    ).filter("NOT allowed")
    counts = dict(disallowed_df.select("source_file", "n_events").collect())
    assert (
        counts
        and dict(rejects.read().groupBy("source_file").count().collect()) == counts
    )


def test_score_images_matches_reference(spark, data_dir):
    rows = rows_of(plans.score_images(spark, data_dir))
    reference = expected.scores(data_dir)
    assert sorted(row["path"] for row in rows) == sorted(reference)
    for row in rows:
        assert row["n_scores"] == 32 and sum(row["scores"]) == pytest.approx(
            1, abs=1e-4
        )
        assert abs(row["scores"] - reference[row["path"]]).max() <= 0.02


def test_classify_images_matches_reference(spark, data_dir):
    def build_expected_row(path: str) -> dict:
        if (vector := expected.scores(data_dir).get(path)) is None:
            return dict(
                path=path,
                status="undecodable",
                label_id=None,
                label=None,
                probability=None,
            )
        label = expected.classify_photo(data_dir, path).label
        status = "no_label" if label is None else "ok"
        label_id = int(vector.argmax())
        return dict(
            path=path,
            status=status,
            label_id=label_id,
            label=label,
            probability=100 * vector[label_id],
        )

    expected_rows = map(build_expected_row, expected.photos(data_dir))
    assert_same_rows(
        plans.classify_images(spark, data_dir), expected_rows, DECODER_TOLERANCE
    )


def test_reclassify_merge_upserts_candidate_predictions(spark, data_dir):
    expected_rows = []
    for file in read_table(data_dir, "image_files"):
        old, new = (
            expected.classify_photo(data_dir, file["path"], name)
            for name in ("current", "candidate")
        )
        stored_label = old.label if file["modified_at"] < CUTOFF else None
        if new.label not in (None, stored_label):
            action = "inserted" if stored_label is None else "relabelled"
            expected_rows.append(
                (
                    file["path"],
                    action,
                    "candidate",
                    *new[1:],
                    stored_label,
                    new.outcome == "alert",
                )
            )
        elif stored_label is not None:
            expected_rows.append(
                (file["path"], "kept", "current", *old[1:], None, False)
            )
    result_df = plans.reclassify_merge(spark, data_dir)
    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, row)) for row in expected_rows],
        DECODER_TOLERANCE,
    )


def test_merge_is_idempotent(spark, sample_dir, tmp_path):
    catalog = Catalog(spark, sample_dir)
    table = PredictionTable(spark, str(tmp_path))
    files_df = catalog.table("image_files")
    table.merge(files_df, catalog.model("current"), "current")
    merged = rows_of(table.merge(files_df, catalog.model("candidate"), "candidate"))
    assert {"kept", "relabelled"} <= {row["action"] for row in merged}
    assert_same_rows(
        table.merge(files_df, catalog.model("candidate"), "candidate"), merged
    )


@pytest.mark.parametrize(
    ("score", "complaint"),
    [(0, "one score vector per image"), ([8.5, 0], "from 0 to 1")],
)
def test_model_must_return_one_probability_vector_per_image(
    spark, tiny_dir, score, complaint
):
    @dataclass
    class ConstantModel:
        labels: tuple = ()
        preprocessing: Preprocessing = Preprocessing()

        def load(self):
            return lambda tensors: np.array([score] * len(tensors))

    with pytest.raises(Exception, match=complaint):
        inference.with_scores(
            Catalog(spark, tiny_dir).table("image_files"), ConstantModel()
        ).collect()


@pytest.mark.parametrize(
    ("layout", "settings"),
    [
        ({}, {}),
        ({"batch": 1}, {"output": "logits", "gives_logits": True}),
        ({"batch": 5, "channels_first": True}, {}),
    ],
)
def test_onnx_scores_match_numpy_reference(spark, tiny_dir, tmp_path, layout, settings):
    weights = networks.make_cnn_weights(n_classes=1001)
    (tmp_path / "network.onnx").write_bytes(networks.build_cnn_model(weights, **layout))
    (tmp_path / "labels.txt").write_text(
        "".join(f"class {class_id}\n" for class_id in range(1001))
    )
    model = OnnxModel.from_files(
        spark, f"{tmp_path}/network.onnx", f"{tmp_path}/labels.txt", **settings
    )
    assert len(model.labels) == 1001

    scored_df = images.with_decoded_image(
        inference.with_scores(Catalog(spark, tiny_dir).table("image_files"), model)
    )
    rows = rows_of(scored_df.dropna(subset="scores"))
    assert len(rows) == len(expected.pictures(tiny_dir))
    for row in rows:
        reference = networks.compute_cnn_scores(
            weights, resize_bilinear(to_pixel_array(row["picture"])) - 117
        )
        assert abs(row["scores"] - reference).max() < 1e-4


def test_model_is_loaded_once_per_worker_across_tasks_and_jobs(
    spark, tiny_dir, tmp_path
):
    class LoadTrackingModel:
        labels, preprocessing = ("kayak",), Preprocessing(4, 4)

        def load(self):
            (tmp_path / uuid.uuid4().hex).write_text(str(os.getpid()))
            return lambda tensors: np.ones((len(tensors), 1))

    files_df = Catalog(spark, tiny_dir).table("image_files").repartition(24)
    for _ in range(3):
        inference.with_scores(files_df, LoadTrackingModel()).select("scores").collect()
        # Run an unrelated job in between so that the workers evict their broadcast variables.
        files_df.mapInArrow(lambda batches: batches, files_df.schema).count()
    loads_by_pid = Counter(file.read_text() for file in tmp_path.iterdir())
    assert set(loads_by_pid.values()) == {1} and len(loads_by_pid) < 24


@pytest.mark.parametrize("from_files", [True, False])
def test_arrow_batch_size_is_bounded_regardless_of_partition_size(spark, from_files):
    class BatchSizeProbe(Preprocessing):
        """Return the size of each image's Arrow batch, in GiB, instead of a tensor."""

        def converter(self):
            return lambda batch: np.full(
                (len(batch), 1), batch.get_total_buffer_size() / 2**30
            )

    class IdentityModel:
        labels, preprocessing = ("kayak",), BatchSizeProbe()

        def load(self):
            return lambda tensors: tensors

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    range_df = spark.range(200, numPartitions=1)
    if from_files:
        files_df = range_df.selectExpr(
            f"X'{encode_jpeg(spark, np.full((200, 200, 3), 90)).hex()}' AS content"
        )
        scored_df = inference.with_scores(files_df, IdentityModel())
    else:
        images_df = range_df.selectExpr(
            "struct(200 height, 200 width, binary(repeat('x', 120000)) pixels) AS picture"
        )
        scored_df = images_df.withColumn(
            "scores", inference.image_scores(IdentityModel())
        )
    batch_bytes = [
        row.scores[0] * 2**30 for row in scored_df.select("scores").collect()
    ]
    assert len(batch_bytes) == 200 and 1 << 20 < max(batch_bytes) < 5 << 20
