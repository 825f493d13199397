"""A pretrained network in ONNX format, run by ONNX Runtime on the executors."""

import posixpath
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import SparkSession

from shorelens.functions.tensors import Preprocessing
from shorelens.models.base import Scorer, read_labels, softmax
from shorelens.storage.folders import Folder

# The network is broadcast to every executor, so its size is checked first.
MAX_NETWORK_BYTES = 1 << 30


@dataclass(frozen=True)
class OnnxModel:
    """An ONNX network with one image input, in NHWC or NCHW layout, with a fixed or dynamic batch size.

    `output` selects an output by name if there are several. Set `gives_logits` if the network has no final softmax.
    """

    network: bytes = field(repr=False)
    labels: tuple[str, ...] = field(repr=False)
    preprocessing: Preprocessing = Preprocessing()
    output: str | None = None
    gives_logits: bool = False
    providers: tuple[str, ...] = ("CPUExecutionProvider",)

    @classmethod
    def from_files(
        cls, spark: SparkSession, network_path: str, labels_path: str, **kwargs
    ) -> "OnnxModel":
        folder = Folder(spark, posixpath.dirname(network_path) or ".")
        filename = posixpath.basename(network_path)
        if folder.size(filename) > MAX_NETWORK_BYTES:
            raise ValueError(f"{network_path} is larger than {MAX_NETWORK_BYTES} bytes")
        return cls(folder.read(filename), read_labels(spark, labels_path), **kwargs)

    def load(self) -> Scorer:
        try:
            import onnxruntime
        except ImportError as exc:
            raise RuntimeError(
                "OnnxModel needs the onnxruntime package on every executor"
            ) from exc

        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            self.network, options, list(self.providers)
        )
        (image_input,) = session.get_inputs()
        output_name = self.output or session.get_outputs()[0].name
        fixed_batch_size = (
            image_input.shape[0] if isinstance(image_input.shape[0], int) else None
        )

        def run_batch(tensors: np.ndarray) -> np.ndarray:
            if fixed_batch_size and len(tensors) < fixed_batch_size:
                return run_batch(
                    np.resize(tensors, (fixed_batch_size, *tensors.shape[1:]))
                )[: len(tensors)]
            return session.run(
                [output_name], {image_input.name: np.ascontiguousarray(tensors)}
            )[0]

        def score(tensors: np.ndarray) -> np.ndarray:
            if image_input.shape[1] == 3:
                tensors = tensors.transpose(0, 3, 1, 2)
            batch_size = fixed_batch_size or len(tensors)
            scores = np.concatenate(
                [
                    run_batch(tensors[start : start + batch_size])
                    for start in range(0, len(tensors), batch_size)
                ]
            )
            return softmax(scores) if self.gives_logits else scores

        return score
