"""Encryption keys and a helper for using secrets in queries without exposing them."""

import hmac
import secrets
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession

from lakeward.functions import protection
from lakeward.operators.frames import literal_frame
from lakeward.sources import files

KEY_BYTES = 32


@dataclass(frozen=True)
class Key:
    """An AES-256 key. The library never persists it; the caller is responsible for storing it."""

    material: bytes = field(repr=False)

    def __post_init__(self):
        if len(self.material) != KEY_BYTES:
            raise ValueError(f"A key must have {KEY_BYTES} bytes")

    @classmethod
    def generate(cls) -> "Key":
        return cls(secrets.token_bytes(KEY_BYTES))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Key":
        """Read a key from a file of 64 hexadecimal digits."""
        files.require_exists(spark, path)
        return cls(
            bytes.fromhex(files.read_bytes(spark, path).decode("ascii", "replace"))
        )

    @property
    def id(self) -> str:
        """A public fingerprint that identifies a token's key without revealing key material."""
        return self._derive(b"key id").hex()[:8]

    @property
    def hash_salt(self) -> bytes:
        """A secret salt that protects hashes of guessable values from dictionary attacks."""
        return self._derive(b"hash salt")

    def encrypt(self, spark: SparkSession, plaintext: Column) -> Column:
        """Encrypt plaintext into a non-deterministic token."""
        return protection.encrypted(
            plaintext, secret_as_subquery(spark, self.material), self.id
        )

    def try_decrypt(self, spark: SparkSession, token: Column) -> Column:
        """Decrypt a token encrypted with this key, returning null for any other value."""
        return protection.try_decrypted(
            token, secret_as_subquery(spark, self.material), self.id
        )

    def _derive(self, purpose: bytes) -> bytes:
        return hmac.digest(self.material, purpose, "sha256")


def secret_as_subquery(spark: SparkSession, secret: bytes) -> Column:
    """Wrap a secret in a scalar subquery. A literal would leak into plans, event logs and errors."""
    return literal_frame(spark, [(secret,)], "secret binary").scalar()
