"""Sharded tables of 62-bit hashes, written by tasks and memory-mapped by others."""

from __future__ import annotations

import os
import uuid

import numpy as np


def mounted(folder: str) -> str:
    """The folder as a plain path, made if missing.

    It must be mounted under the same path on every machine, since its files
    are memory-mapped.
    """
    folder = folder.removeprefix("file://").removeprefix("file:")
    if "://" in folder:
        raise ValueError(f"{folder} can't be memory-mapped; name a mounted folder")
    os.makedirs(folder, exist_ok=True)
    return folder


def open_arrays(folder: str, name: str) -> dict[str, np.ndarray] | None:
    """The arrays that ``save_arrays`` wrote, mapped; None if there are none."""
    path = f"{folder}/{name}"
    if not os.path.isdir(path):
        return None
    return {f[:-4]: np.load(f"{path}/{f}", mmap_mode="r") for f in os.listdir(path)}


def shard_of(keys: np.ndarray, count: int) -> np.ndarray:
    """The shard of each 62-bit key; ascending keys have ascending shards."""
    return ((keys >> np.uint64(30)) * np.uint64(count)) >> np.uint64(32)


def to_planes(keys: np.ndarray) -> bytes:
    """Sorted keys byte by byte, so that compression finds the equal high bytes."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(planes: bytes) -> np.ndarray:
    """The keys behind ``to_planes``."""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, each with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def save_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays so that a repeated task leaves one whole copy."""
    whole, part = f"{folder}/{name}", f"{folder}/.{name}-{uuid.uuid4().hex}"
    os.makedirs(part)
    for key, array in arrays.items():
        np.save(f"{part}/{key}.npy", array)
    try:
        os.rename(part, whole)
    except OSError:  # another attempt was first, with equal contents
        if not os.path.isdir(whole):
            raise
        for key in arrays:
            os.remove(f"{part}/{key}.npy")
        os.rmdir(part)
