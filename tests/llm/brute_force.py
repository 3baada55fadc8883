"""Brute-force reference implementations used to verify the corpus operators."""

import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase
from struct import pack
from zlib import crc32

from tokenizers import Tokenizer

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def near_copy_groups(
    rows: list[tuple[int, str | None]],
) -> list[tuple[int, int, int, bool]]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            merged_group = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged_group, merged_group))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def pieces(rows, tokenizer_path, max_length: int) -> list[tuple]:
    """Return the document ID, chunk index, start offset, length and checksum of each token chunk."""
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    chunks = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            checksum = crc32(pack(f"<{len(chunk)}I", *chunk))
            chunks.append((doc_id, chunk_index, start, len(chunk), checksum))
    return chunks
