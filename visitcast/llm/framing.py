"""Encode and decode length-delimited records in the TFRecord format.

A record consists of the payload length (8 bytes), the masked CRC-32C of the length, the payload, and the masked
CRC-32C of the payload. All integers are little-endian. Checksum computation is vectorized across records.
"""

from itertools import pairwise

import numpy as np

from visitcast.llm.batches import lengths_to_offsets

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_HEADER_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
FRAME_BYTES = _HEADER_BYTES + _CHECKSUM_BYTES

# The reflected Castagnoli polynomial, and the constant that TFRecord adds to a rotated checksum to mask it.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
_BLOCK_BYTES = 128


def _shift_bits(registers: np.ndarray, bits: int) -> np.ndarray:
    for _ in range(bits):
        registers = (registers >> 1) ^ (registers & 1) * np.uint32(_POLYNOMIAL)
    return registers


def _compute_crc_prefix() -> bytes:
    """Return the four bytes that advance a zeroed CRC register to the standard initial value (all ones)."""
    register = 0xFFFFFFFF
    for _ in range(32):
        register = (
            (register ^ _POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
        )
    return register.to_bytes(4, "little")


_BYTE_VALUES = np.arange(256, dtype=np.uint32)
_CRC_BYTE_TABLE = _shift_bits(_BYTE_VALUES, 8)
_CRC_BLOCK_TABLES = _shift_bits(
    np.stack([_BYTE_VALUES << shift for shift in (0, 8, 16, 24)]), 8 * _BLOCK_BYTES
).tolist()
_CRC_PREFIX = _compute_crc_prefix()


def crc32c(messages: list[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    A zero-initialized CRC is linear and ignores leading zeros, so messages are left-padded to whole blocks, all blocks
    are processed in one vectorized pass, and the block CRCs are then combined per message.
    """
    padded = [
        bytes(-(len(message) + len(_CRC_PREFIX)) % _BLOCK_BYTES) + _CRC_PREFIX + message
        for message in messages
    ]
    blocks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, _BLOCK_BYTES)
    registers = np.zeros(len(blocks), np.uint32)
    for column in blocks.T:
        registers = _CRC_BYTE_TABLE.take(registers.astype(np.uint8) ^ column) ^ (
            registers >> 8
        )

    block_crcs, checksums = registers.tolist(), []
    table0, table1, table2, table3 = _CRC_BLOCK_TABLES
    for start, stop in pairwise(
        lengths_to_offsets(
            [len(message) // _BLOCK_BYTES for message in padded]
        ).tolist()
    ):
        crc = 0
        for block_crc in block_crcs[start:stop]:
            crc = (
                table0[crc & 255]
                ^ table1[crc >> 8 & 255]
                ^ table2[crc >> 16 & 255]
                ^ table3[crc >> 24]
                ^ block_crc
            )
        checksums.append(crc)
    return ~np.array(checksums, np.uint32)


def encode_records(payloads: list[bytes]) -> list[bytes]:
    """Encode each payload as a TFRecord."""
    lengths = [len(payload).to_bytes(_LENGTH_BYTES, "little") for payload in payloads]
    return list(
        map(
            b"".join,
            zip(
                lengths,
                _masked_checksums(lengths),
                payloads,
                _masked_checksums(payloads),
            ),
        )
    )


def decode_records(records: list[bytes]) -> list[bytes | None]:
    """Return the payload of each record, or None if its length or either checksum is invalid."""
    payloads = [record[_HEADER_BYTES:-_CHECKSUM_BYTES] for record in records]
    return [
        payload if expected == record else None
        for payload, expected, record in zip(
            payloads, encode_records(payloads), records
        )
    ]


def _masked_checksums(messages: list[bytes]) -> list[bytes]:
    checksums = crc32c(messages)
    masked = (checksums >> 15 | checksums << 17) + np.uint32(_MASK_DELTA)
    return [
        checksum.to_bytes(_CHECKSUM_BYTES, "little") for checksum in masked.tolist()
    ]
