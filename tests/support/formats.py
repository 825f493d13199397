"""Reference CSV, Avro and JPEG codecs that favour simplicity over speed."""

import itertools
import math
import struct

import numpy as np


def parse_csv_records(content: str) -> list[tuple[str, list[str] | None]]:
    """Return the raw text and field values of each record.

    A record with malformed quoting consumes the rest of the input, and its values are None.
    """
    text = content.removeprefix("\ufeff")
    records = []
    start = 0

    def newline_length(pos: int) -> int:
        return 2 if text.startswith("\r\n", pos) else int(text.startswith("\n", pos))

    while start < len(text):
        if newline_length(start):
            start += newline_length(start)
            continue
        values, state, pos = [""], "start", start
        while (
            pos < len(text)
            and state != "broken"
            and (state == "quoted" or not newline_length(pos))
        ):
            character = text[pos]
            pos += 1
            if character == '"':
                values[-1] += '"' * (state == "closed")
                state = {
                    "start": "quoted",
                    "quoted": "closed",
                    "closed": "quoted",
                    "bare": "broken",
                }[state]
            elif character == "," and state != "quoted":
                values, state = [*values, ""], "start"
            else:
                values[-1] += character
                state = {"start": "bare", "closed": "broken"}.get(state, state)
        if state in ("broken", "quoted"):
            return [*records, (text[start:], None)]
        records.append((text[start:pos], values))
        start = pos
    return records


def encode_avro(kind, value) -> bytes:
    if isinstance(kind, list):
        branch = next(
            index
            for index, option in enumerate(kind)
            if (option == "null") == (value is None)
        )
        return encode_avro("long", branch) + encode_avro(kind[branch], value)
    if isinstance(kind, dict):
        if kind["type"] == "enum":
            return encode_avro("long", kind["symbols"].index(value))
        return b"".join(
            encode_avro(field["type"], value[field["name"]]) for field in kind["fields"]
        )
    if kind == "long":
        remaining = 2 * value if value >= 0 else -2 * value - 1
        encoded = b""
        while remaining > 127:
            remaining, encoded = remaining >> 7, encoded + bytes(
                [remaining & 127 | 128]
            )
        return encoded + bytes([remaining])
    if kind in ("string", "bytes"):
        content = value.encode() if isinstance(value, str) else value
        return encode_avro("long", len(content)) + content
    return b"" if kind == "null" else struct.pack("<f", value)


def encode_avro_frame(schema_id: int, schema: dict, record: dict) -> bytes:
    return struct.pack(">BI", 0, schema_id) + encode_avro(schema, record)


def decode_avro_record(schema: dict, body: bytes) -> dict | None:
    """Decode a flat Avro record, or return None if the body is truncated or malformed."""
    stream = iter(body)

    def read(kind):
        if isinstance(kind, list):
            return read(dict(enumerate(kind))[read("long")])
        if kind == "long":
            varint = 0
            for shift in range(0, 70, 7):
                byte = next(stream)
                varint |= (byte & 127) << shift
                if byte < 128:
                    return varint >> 1 ^ -(varint & 1)
            raise ValueError("endless number")
        if kind == "null":
            return None
        size = 4 if kind == "float" else read("long")
        content = bytes(itertools.islice(stream, size))
        if len(content) < size:
            raise ValueError("cut off")
        return (
            struct.unpack("<f", content)[0]
            if kind == "float"
            else content.decode() if kind == "string" else content
        )

    try:
        return {field["name"]: read(field["type"]) for field in schema["fields"]}
    except (StopIteration, KeyError, ValueError):
        return None


def decode_jpeg(content: bytes | None) -> np.ndarray | None:
    """Decode a baseline JPEG without chroma subsampling to RGB, with no intermediate rounding.

    Return None if the content is not a complete JPEG.
    """
    if not content or content[:2] != b"\xff\xd8" or content[-2:] != b"\xff\xd9":
        return None
    quant_tables, huffman_tables, pos, marker = {}, {}, 2, None
    while marker != 0xDA:
        marker, size = struct.unpack_from(">xBH", content, pos)
        body, pos = content[pos + 4 : pos + 2 + size], pos + 2 + size
        if marker == 0xDB:
            quant_tables[body[0]] = np.array(list(body[1:65]))
        elif marker == 0xC0:
            (height, width), quant_ids = struct.unpack_from(">HH", body, 1), body[8::3]
        elif marker == 0xC4:
            huffman_tables[body[0]], code, symbols = {}, 0, iter(body[17:])
            for length, count in enumerate(body[1:17], start=1):
                huffman_tables[body[0]] |= {
                    f"{code + index:0{length}b}": next(symbols)
                    for index in range(count)
                }
                code = 2 * (code + count)
    bits = (
        bit
        for byte in content[pos:-2].replace(b"\xff\x00", b"\xff")
        for bit in f"{byte:08b}"
    )

    def read_symbol(table: dict) -> int:
        return next(table[code] for code in itertools.accumulate(bits) if code in table)

    def read_signed(size: int) -> int:
        value = int("0" + "".join(itertools.islice(bits, size)), 2)
        return value if 2 * value >= 2**size else value - 2**size + 1

    zigzag = sorted(
        itertools.product(range(8), repeat=2),
        key=lambda coord: (sum(coord), coord[1 - sum(coord) % 2]),
    )
    dct_basis = np.cos(np.outer(np.arange(8), 2 * np.arange(8) + 1) * math.pi / 16) / 2
    dct_basis[0] /= math.sqrt(2)
    planes = np.zeros((len(quant_ids), height + 8, width + 8))
    dc_values = [0] * len(quant_ids)
    for top, left, channel in itertools.product(
        range(0, height, 8), range(0, width, 8), range(len(quant_ids))
    ):
        selector = body[2 + 2 * channel]
        dc_values[channel] += read_signed(read_symbol(huffman_tables[selector >> 4]))
        coeffs = [dc_values[channel]]
        while len(coeffs) < 64 and (
            run_size := read_symbol(huffman_tables[16 + (selector & 15)])
        ):
            coeffs += [0] * (run_size >> 4) + [read_signed(run_size & 15)]
        block = np.zeros((8, 8))
        block[tuple(zip(*zigzag))] = (
            np.pad(coeffs, (0, 64 - len(coeffs))) * quant_tables[quant_ids[channel]]
        )
        planes[channel, top : top + 8, left : left + 8] = (
            dct_basis.T @ block @ dct_basis
        )
    luma, cb, cr = [*planes[:, :height, :width].clip(-128, 127), 0, 0][:3]
    rgb = [luma + 1.402 * cr, luma - 0.344136 * cb - 0.714136 * cr, luma + 1.772 * cb]
    return (np.stack(rgb, axis=2) + 128).round().clip(0, 255)


def resize_bilinear(
    pixels: np.ndarray, height: int = 224, width: int = 224
) -> np.ndarray:
    """Resize by bilinear interpolation without a half-pixel offset, using two double-precision matrix products."""

    def build_weights(source_size: int, target_size: int) -> np.ndarray:
        weights = np.zeros((target_size, source_size))
        for index in range(target_size):
            low, fraction = divmod(index * source_size / target_size, 1)
            weights[index, int(low)] += 1 - fraction
            weights[index, min(int(low) + 1, source_size - 1)] += fraction
        return weights

    planes = (
        build_weights(pixels.shape[0], height)
        @ pixels.transpose(2, 0, 1)
        @ build_weights(pixels.shape[1], width).T
    )
    return planes.transpose(1, 2, 0)


def encode_jpeg(
    spark, pixels: np.ndarray, progressive: bool = False, kind: str = "jpeg"
) -> bytes:
    """Encode greyscale or RGB pixels with the JDK's ImageIO, which applies chroma subsampling as real cameras do."""
    jvm, (height, width) = spark._jvm, pixels.shape[:2]
    image_class = jvm.java.awt.image.BufferedImage
    image = image_class(
        width,
        height,
        image_class.TYPE_BYTE_GRAY if pixels.ndim == 2 else image_class.TYPE_3BYTE_BGR,
    )
    image.getRaster().setDataElements(
        0, 0, width, height, pixels.astype(np.uint8).tobytes()
    )
    writer = jvm.javax.imageio.ImageIO.getImageWritersByFormatName(kind).next()
    write_param = writer.getDefaultWriteParam()
    if progressive:
        write_param.setProgressiveMode(jvm.javax.imageio.ImageWriteParam.MODE_DEFAULT)
    buffer = jvm.java.io.ByteArrayOutputStream()
    stream = jvm.javax.imageio.stream.MemoryCacheImageOutputStream(buffer)
    writer.setOutput(stream)
    writer.write(None, jvm.javax.imageio.IIOImage(image, None, None), write_param)
    stream.close()
    return bytes(buffer.toByteArray())


def make_solid_color_jpeg(
    height: int, width: int, samples: list[int], adobe_transform: int | None = None
) -> bytes:
    """Build a baseline JPEG with a constant value per channel. Each block after a channel's first takes two bits."""

    def encode_segment(marker: int, body: bytes) -> bytes:
        return bytes([0xFF, marker]) + (len(body) + 2).to_bytes(2) + body

    def encode_block(dc_diff: int) -> str:
        size = abs(dc_diff).bit_length()
        value = (
            f"{dc_diff if dc_diff > 0 else dc_diff + 2**size - 1:0{size}b}"
            if size
            else ""
        )
        return f"{'1' * size}0{value}0"

    channels = range(1, len(samples) + 1)
    bits = "".join(encode_block(sample - 128) for sample in samples)
    bits += encode_block(0) * len(samples) * (-(-height // 8) * -(-width // 8) - 1)
    bits += "1" * (-len(bits) % 8)
    frame_header = b"\x08" + height.to_bytes(2) + width.to_bytes(2)
    return b"".join(
        [
            b"\xff\xd8",
            (
                b""
                if adobe_transform is None
                else encode_segment(
                    0xEE, b"Adobe\0\x64\0\0\0\0" + bytes([adobe_transform])
                )
            ),
            encode_segment(0xDB, b"\0" + b"\x08" * 64),
            encode_segment(
                0xC0,
                frame_header
                + bytes(
                    [len(samples), *(byte for ch in channels for byte in (ch, 0x11, 0))]
                ),
            ),
            encode_segment(0xC4, b"\x00" + b"\1" * 9 + bytes(7) + bytes(range(9))),
            encode_segment(0xC4, b"\x10\1" + bytes(16)),
            encode_segment(
                0xDA,
                bytes(
                    [
                        len(samples),
                        *(byte for ch in channels for byte in (ch, 0)),
                        0,
                        63,
                        0,
                    ]
                ),
            ),
            int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\0"),
            b"\xff\xd9",
        ]
    )


def make_corrupt_oversized_jpeg(side: int, samples: list[int]) -> bytes:
    """Build a synthetic corrupt JPEG: a megabyte of valid scan data whose header declares a larger square image."""
    jpeg = make_solid_color_jpeg(16_000, 16_000 // len(samples), samples)
    size_offset = jpeg.index(b"\xff\xc0") + 5
    return jpeg[:size_offset] + 2 * side.to_bytes(2) + jpeg[size_offset + 4 :]
