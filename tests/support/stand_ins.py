"""Fakes for testing the real adapters: synthetic PDFs, an ONNX model and an LLM service."""

import io
import json
import re
import zlib
from collections.abc import Iterator
from urllib.request import Request

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from citerate.functions.vectors import to_matrix
from citerate.plugins.encoders import words
from citerate.sources.filesystem import SharedPath

INSUFFICIENT_CONTEXT_ANSWER = "The context is not enough to answer."

_FLOAT, _INT64 = 1, 7
_FONT = (
    b"<< /Type /Font /Subtype /Type0 /BaseFont /Arial /Encoding /Identity-H /ToUnicode /Identity-H"
    b" /DescendantFonts [<< /Type /Font /Subtype /CIDFontType2 /BaseFont /Arial"
    b" /CIDSystemInfo << /Registry (Adobe) /Ordering (Identity) /Supplement 0 >> >>] >>"
)


def export_encoder(word_vectors: DataFrame, output_dir: str) -> None:
    """Write a tokenizer and a single-node ONNX model that looks up each token's word vector."""
    table = word_vectors.toArrow()
    weights = to_matrix(table["weights"])
    weights = np.vstack([np.full_like(weights[:1], 1e-6), weights])
    vocabulary = {
        word: n for n, word in enumerate(["[UNK]", *table["word"].to_pylist()])
    }
    tokenizer = Tokenizer(models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex(r"\p{L}+|\S"), "removed", invert=True
    )
    spark = word_vectors.sparkSession
    SharedPath(spark, f"{output_dir}/tokenizer.json").create_file(
        tokenizer.to_str().encode()
    )
    SharedPath(spark, f"{output_dir}/model.onnx").create_file(
        _build_lookup_model(weights)
    )


def fake_llm_service(request: Request, timeout: float) -> io.BytesIO:
    """Return and cite the context sentence with the highest word overlap with the question."""
    prompt = json.loads(request.data)["messages"][-1]["content"]
    context, _, question = prompt.partition("\n\nQuestion: ")
    question_words = set(words(question))
    max_overlap = 0
    answer = INSUFFICIENT_CONTEXT_ANSWER
    for doc_number, block in enumerate(
        re.split(r"--- Document \d+ .* ---\n", context)[1:], 1
    ):
        label, _, text = block.partition("\n")
        for sentence in re.split(r"(?<=[.!?])\s+|\n", text):
            if (
                len(overlap := question_words.intersection(words(sentence)))
                > max_overlap
            ):
                max_overlap = len(overlap)
                answer = f"{sentence} [{label or f'Document {doc_number}'}]"
    return io.BytesIO(
        json.dumps({"choices": [{"message": {"content": answer}}]}).encode()
    )


def build_pdf(content: bytes) -> bytes:
    """Build a PDF from UTF-8 text whose pages are separated by form feeds.

    Empty or undecodable content is returned unchanged to simulate a corrupt file.
    """
    try:
        pages = content.decode().split("\f") if content else []
    except UnicodeDecodeError:
        pages = []
    if not pages:
        return content
    page_refs = b" ".join(b"%d 0 R" % (4 + 2 * i) for i in range(len(pages)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%b] /Count %d /MediaBox [0 0 595 842]"
        b" /Resources << /Font << /F 3 0 R >> >> >>" % (page_refs, len(pages)),
        _FONT,
    ]
    for page in pages:
        lines = " ".join(
            f"<{line.encode('utf-16-be').hex()}> Tj T*" for line in page.split("\n")
        )
        stream = zlib.compress(f"BT /F 9 Tf 11 TL 40 800 Td {lines} ET".encode())
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(
            b"<< /Filter /FlateDecode /Length %d >>\nstream\n%b\nendstream"
            % (len(stream), stream)
        )
    pdf = bytearray(b"%PDF-1.4\n")
    xref_entries = [b"0000000000 65535 f \n"]
    for object_number, body in enumerate(objects, 1):
        xref_entries.append(b"%010d 00000 n \n" % len(pdf))
        pdf += b"%d 0 obj\n%b\nendobj\n" % (object_number, body)
    trailer = b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n" % (
        len(xref_entries),
        len(pdf),
    )
    return bytes(
        pdf
        + b"xref\n0 %d\n%b%b%%%%EOF\n"
        % (len(xref_entries), b"".join(xref_entries), trailer)
    )


def read_pdf(content: bytes) -> Iterator[str]:
    """Yield the text of each page of a PDF written by ``build_pdf``.

    Used as the parser plugin because no PDF library is installed.
    """
    if not content.startswith(b"%PDF-"):
        raise ValueError("not a PDF file")
    for header in re.finditer(rb"/FlateDecode /Length (\d+) >>\nstream\n", content):
        stream = zlib.decompress(
            content[header.end() : header.end() + int(header[1])]
        ).decode()
        lines = re.findall(r"<([0-9a-f]*)> Tj", stream)
        yield "\n".join(bytes.fromhex(line).decode("utf-16-be") for line in lines)


def _build_lookup_model(weights: np.ndarray) -> bytes:
    """Serialize an ONNX embedding lookup model.

    The protobuf is encoded manually because the ONNX package is not installed.
    """

    def encode_value_info(name: bytes, element_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
        )

    shape = ((1, size) for size in weights.shape)
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, b"weights"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
            ),
        ),
        (2, b"lookup"),
        (
            5,
            _encode_message(
                *shape,
                (2, _FLOAT),
                (8, b"weights"),
                (9, weights.astype("<f4").tobytes()),
            ),
        ),
        (11, encode_value_info(b"input_ids", _INT64)),
        (12, encode_value_info(b"states", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    return b"".join(
        (
            _encode_varint(field_number << 3) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(field_number << 3 | 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
