"""Writes sentencepiece model files from a list of scored pieces.

A model file is a protocol buffer message. Only the fields that fix a tokenizer's behaviour are
written: the pieces, the kind of model and a normaliser that leaves texts as they are.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable

UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _data(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def model_file(
    pieces: Iterable[tuple[str, float, int]], kind: int, spaces_as_marks: bool
) -> bytes:
    """Bytes of a model; ids follow the order of ``pieces`` (text, score, piece kind).

    ``spaces_as_marks`` puts a space before each text and writes spaces as U+2581, the usual
    convention of sentencepiece vocabularies.
    """
    listed = b"".join(
        _data(1, _data(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, piece))
        for text, score, piece in pieces
    )
    byte_fallback = _number(35, int(spaces_as_marks))
    marks = int(spaces_as_marks)
    normaliser = _data(1, b"identity") + _number(3, marks) + _number(4, 0) + _number(5, marks)
    return listed + _data(2, _number(3, kind) + byte_fallback) + _data(3, normaliser)
