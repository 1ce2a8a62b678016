"""Masking, encryption and hashing of string columns. All functions propagate nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.functions.text import matches_pattern

MASK = "****"
VISIBLE_CHARACTERS = 2


def masked(text: Column) -> Column:
    """Mask all but the first two characters. Values of two characters or fewer are fully masked."""
    visible_length = F.when(
        F.length(text) > VISIBLE_CHARACTERS, VISIBLE_CHARACTERS
    ).otherwise(0)
    return F.concat(F.left(text, visible_length), F.lit(MASK))


def encrypted(text: Column, key: Column, key_id: str) -> Column:
    """Encrypt with AES-GCM and a new random nonce to a single-line ``<key id>:<base64>`` token."""
    ciphertext = F.base64(F.aes_encrypt(text, key, F.lit("GCM")))
    return F.concat(F.lit(f"{key_id}:"), F.replace(ciphertext, F.lit("\r\n")))


def is_token(text: Column) -> Column:
    """Check whether a string matches the encrypted token format, regardless of key."""
    return matches_pattern(text, "[0-9a-f]{8}:[A-Za-z0-9+/]{38,}={0,2}")


def try_decrypted(token: Column, key: Column, key_id: str) -> Column:
    """Decrypt a token encrypted with this key. Return null for corrupt tokens and other values.

    A failed decryption incurs a JVM exception, so values without the key id prefix are skipped.
    """
    prefix = f"{key_id}:"
    ciphertext = F.try_to_binary(
        F.substr(token, F.lit(len(prefix) + 1)), F.lit("base64")
    )
    plaintext = F.try_aes_decrypt(ciphertext, key, F.lit("GCM"))
    return F.when(token.startswith(prefix), plaintext.cast("string"))


def salted_hash(text: Column, salt: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of the salt bytes followed by the UTF-8 text."""
    return F.sha2(F.concat(salt, text.cast("binary")), 256)
