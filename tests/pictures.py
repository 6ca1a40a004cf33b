"""Synthetic test images and minimal PNG and JPEG encoders."""

import struct
import zlib

import numpy as np

GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGB_ALPHA = 6
END_OF_BLOCK = "0"


def make_noise_image(height, width, channels=3, seed=0):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def make_tinted_image(label, seed):
    """Return a small noise image tinted red for class 0 and blue for class 1."""
    tint = np.array([[150, 40, 40], [40, 40, 150]], np.uint8)[label]
    return make_noise_image(10 + seed % 5, 14 - seed % 3, seed=seed) // 3 + tint


def row_to_pixels(row):
    return np.frombuffer(row.pixels, np.uint8).reshape(row.height, row.width, 3)


def encode_png(
    samples, colour_type=RGB, bit_depth=8, width=None, filtered=False, **extra_chunks
):
    """Encode a PNG using the rows of ``samples`` as raw scanlines, writing any extra chunks before IDAT."""
    header = struct.pack(
        ">IIBBBBB",
        width or samples.shape[1],
        len(samples),
        bit_depth,
        colour_type,
        0,
        0,
        0,
    )
    scanlines = (
        _filter_rows(samples)
        if filtered
        else b"".join(b"\0" + row.tobytes() for row in samples)
    )
    chunks = {
        "IHDR": header,
        **extra_chunks,
        "IDAT": zlib.compress(scanlines),
        "IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        _encode_png_chunk(chunk_type.encode(), payload)
        for chunk_type, payload in chunks.items()
    )


def encode_jpeg(blocks, progressive=False, segments=()):
    """Encode a JPEG of solid 8x8 blocks from stored component values of shape (rows, columns, components)."""
    n_rows, n_columns, n_components = blocks.shape
    dc_diffs = (
        np.diff(blocks.reshape(-1, n_components).astype(int), axis=0, prepend=128)
        .ravel()
        .tolist()
    )
    component_ids = range(1, n_components + 1)
    frame = struct.pack(">BHHB", 8, 8 * n_rows, 8 * n_columns, n_components) + b"".join(
        bytes([n, 0x11, 0]) for n in component_ids
    )
    quantization_table = bytes([0, *[8] * 64])
    huffman_tables = bytes(
        [0x00, 0, 0, 0, 12, *[0] * 12, *range(12), 0x10, 1, *[0] * 15, 0]
    )
    headers = [
        *segments,
        (0xDB, quantization_table),
        (0xC2 if progressive else 0xC0, frame),
        (0xC4, huffman_tables),
    ]
    if progressive:
        ac_scans = [
            _scan([component_id], 1, 63, END_OF_BLOCK * n_rows * n_columns)
            for component_id in component_ids
        ]
        scans = [
            _scan(component_ids, 0, 0, "".join(map(_encode_coefficient, dc_diffs))),
            *ac_scans,
        ]
    else:
        scans = [
            _scan(
                component_ids,
                0,
                63,
                "".join(_encode_coefficient(diff) + END_OF_BLOCK for diff in dc_diffs),
            )
        ]
    return b"".join(
        [
            b"\xff\xd8",
            *(_encode_jpeg_segment(*header) for header in headers),
            *scans,
            b"\xff\xd9",
        ]
    )


def encode_subsampled_jpeg(luma, chroma):
    """Encode a luma plane and two half-resolution chroma planes as a 4:2:0 JPEG, keeping all DCT coefficients."""
    dct_basis = (
        np.cos(np.outer(np.arange(8), np.arange(8) + 0.5) * np.pi / 8)
        * np.r_[0.125, [0.25] * 7][:, None] ** 0.5
    )
    zigzag = sorted(
        np.ndindex(8, 8), key=lambda pos: (sum(pos), pos[0] if sum(pos) % 2 else pos[1])
    )
    bits, previous_dc = "", [0, 0, 0]
    for row, column in np.ndindex(len(luma) // 16, luma.shape[1] // 16):
        blocks = [
            (0, luma[16 * row + 8 * y :, 16 * column + 8 * x :])
            for y, x in np.ndindex(2, 2)
        ]
        for component, block in blocks + [
            (n, plane[8 * row :, 8 * column :]) for n, plane in enumerate(chroma, 1)
        ]:
            coefficients = (
                (dct_basis @ (block[:8, :8] - 128.0) @ dct_basis.T).round().astype(int)
            )
            dc, *ac_coefficients = (int(coefficients[pos]) for pos in zigzag)
            bits, previous_dc[component], zero_run = (
                bits + _encode_coefficient(dc - previous_dc[component]),
                dc,
                0,
            )
            for value in ac_coefficients:
                if value:
                    bits += (
                        f"{0xF0:09b}" * (zero_run // 16)
                        + f"{zero_run % 16:05b}"
                        + _encode_coefficient(value)
                    )
                zero_run = 0 if value else zero_run + 1
            bits += "0" * 9 * bool(zero_run)
    frame = struct.pack(">BHHB", 8, *luma.shape, 3) + bytes(
        [1, 0x22, 0, 2, 0x11, 0, 3, 0x11, 0]
    )
    huffman_tables = bytes(
        [
            0x00,
            0,
            0,
            0,
            12,
            *[0] * 12,
            *range(12),
            0x10,
            *[0] * 8,
            255,
            *[0] * 7,
            *range(255),
        ]
    )
    headers = (0xDB, bytes([0, *[1] * 64])), (0xC0, frame), (0xC4, huffman_tables)
    return b"".join(
        [
            b"\xff\xd8",
            *(_encode_jpeg_segment(*header) for header in headers),
            _scan([1, 2, 3], 0, 63, bits),
            b"\xff\xd9",
        ]
    )


def _filter_rows(samples):
    """Return filtered scanlines, cycling through the five PNG filter types."""
    padded = np.pad(samples.astype(int), ((1, 0), (1, 0), (0, 0)))
    left, above, upper_left = neighbours = np.array(
        [padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]]
    )
    paeth = np.choose(
        abs(left + above - upper_left - neighbours).argmin(axis=0), neighbours
    )
    predictors = 0 * left, left, above, (left + above) // 2, paeth
    residuals = [
        (row - predictors[y % 5][y]).astype(np.uint8) for y, row in enumerate(samples)
    ]
    return b"".join(bytes([y % 5]) + row.tobytes() for y, row in enumerate(residuals))


def _encode_jpeg_segment(marker, payload):
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def _scan(component_ids, spectral_start, spectral_end, bits):
    header = bytes(
        [
            len(component_ids),
            *(byte for n in component_ids for byte in (n, 0)),
            spectral_start,
            spectral_end,
            0,
        ]
    )
    bits += "1" * (-len(bits) % 8)
    return _encode_jpeg_segment(0xDA, header) + int(bits, 2).to_bytes(
        len(bits) // 8
    ).replace(b"\xff", b"\xff\0")


def _encode_coefficient(value):
    n_bits = abs(value).bit_length()
    return f"{n_bits:04b}" + (
        f"{value if value > 0 else value + 2**n_bits - 1:0{n_bits}b}" if n_bits else ""
    )


def _encode_png_chunk(chunk_type, payload):
    return (
        struct.pack(">I", len(payload))
        + chunk_type
        + payload
        + struct.pack(">I", zlib.crc32(chunk_type + payload))
    )
