"""Validators for the checksums embedded in credential formats, used to tell real tokens from false positives."""

import hashlib
import string
import zlib
from functools import reduce

# Encoding alphabets and the Bech32 generator coefficients (BIP 173).
BASE62_ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32_ALPHABET = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_valid_crc32(token: str) -> bool:
    """Check that the last six characters are the base62-encoded CRC-32 of the payload after the first underscore."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62_ALPHABET)


def has_valid_base58_checksum(token: str) -> bool:
    """Check that the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    number = _decode_base_n(token, BASE58_ALPHABET)
    data = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_valid_bech32_checksum(token: str) -> bool:
    """Verify the Bech32 checksum over the human-readable prefix and the data part."""
    prefix, _, data = token.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    remainder = 1
    for value in [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
        *map(BECH32_ALPHABET.index, data),
    ]:
        overflow, remainder = divmod(remainder << 5 | value, 2**30)
        for bit, coefficient in enumerate(BECH32_GENERATOR):
            remainder ^= coefficient * (overflow >> bit & 1)
    return remainder == 1


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
