"""Brute-force reference implementations of the operators, over (id, text) pairs with unique ids."""

import math
import re
import statistics
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import accumulate, combinations, count, cycle, groupby

import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from ordermill.llm.languages import CHARACTER_CLASSES, LanguageReference
from ordermill.llm.notices import TEMPLATES
from ordermill.llm.tokens.chunks import resolve_tokenizer_path
from tests.llm.samples import TARGET_TEXTS


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sliding_windows(sequence, length: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + length])
        for start in range(len(sequence) - length + 1)
    ]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def digest(content: bytes | str) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def license_scan(texts, templates=TEMPLATES, threshold=Fraction(9, 10)):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    for doc_id, text in texts:
        words, base_matches, scores = tokenize(text), [], []
        for template in templates:
            pattern, required, excluded = map(
                tokenize, (template.wording, template.needs, template.unless)
            )
            if template.phrase:
                ends = [
                    i + len(pattern)
                    for i, word in enumerate(words)
                    if word == pattern[0]
                ]
                ends = [
                    end
                    for end in ends
                    if set(words[end : end + 1]).isdisjoint(excluded)
                ]
                starts = [
                    end - len(pattern)
                    for end in ends
                    if words[end - len(pattern) : end] == pattern
                ]
                base_matches += [
                    (start, template.label) for start in starts if template.base
                ]
                overlaps = [1] * len(starts)
            else:
                stride = next(
                    2**power for power in count(3) if 2**power >= len(pattern)
                )
                blocks = [
                    set(words[start : start + 2 * stride])
                    for start in range(0, len(words), stride)
                ]
                blocks = [
                    block
                    for block in blocks
                    if block.issuperset(required) and block.isdisjoint(excluded)
                ]
                overlaps = [
                    Fraction(len(block & set(pattern)), len(set(pattern)))
                    for block in blocks
                ]
            scores += [
                (overlap, template.label)
                for overlap in overlaps
                if overlap >= threshold
            ]
        starts = [start for start, _ in base_matches] or [None]
        labels = (
            ",".join(sorted({label for _, label in matches}))
            for matches in (base_matches, scores)
        )
        score = max((float(overlap) for overlap, _ in scores), default=0.0)
        yield doc_id, len(words), len(base_matches), min(starts), max(
            starts
        ), *labels, score


def jaccard_join(texts, shingle_size=4, threshold=Fraction(85, 100)):
    shingle_sets = {}
    for doc_id, text in texts:
        words = split_words(ascii_lower(text))
        shingle_sets[doc_id] = set(
            sliding_windows(words, min(shingle_size, len(words)) or 1)
        )
    neighbors = defaultdict(list)
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and overlap >= threshold * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            neighbors[a].append(b)
            neighbors[b].append(a)
    component = {}
    for min_id in sorted(shingle_sets):
        stack = [min_id]
        while stack:
            if (doc_id := stack.pop()) not in component:
                component[doc_id] = min_id
                stack += neighbors[doc_id]
    return [
        (doc_id, len(shingles), component[doc_id], len(neighbors[doc_id]))
        for doc_id, shingles in shingle_sets.items()
    ]


def jaccard_components(texts):
    return [row[:3] for row in jaccard_join(texts)]


def token_shards(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    offset = 0
    for doc_id, text in sorted(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(ids), zlib.crc32(packed(ids))
        offset += len(ids)


def quality_counts(texts):
    for doc_id, text in texts:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        trigrams = sliding_windows(words, 3)
        counts = Counter(trigrams)
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        num_repeated = len({start + offset for start in starts for offset in range(3)})
        num_symbols = sum(character in "#*$%&|<>" for character in text or "")
        failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
        yield doc_id, len(words), len("".join(words)), num_symbols, len(lines) - len(
            set(lines)
        ), num_repeated, failed


def bpe_round_trip(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len(ids), digest(packed(ids)), digest(
            tokenizer.decode(ids, skip_special_tokens=False)
        )


def token_counts(texts):
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    for doc_id, text in texts:
        num_tokens = len(model.encode(text or ""))
        yield doc_id, len((text or "").encode()), num_tokens, num_tokens > 4096


def exact_dedup(texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in texts:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        yield from (
            (doc_id, max(ids), len(ids), doc_id == max(ids), digest(text))
            for doc_id in ids
        )


def source_targets(sizes: dict, weights: dict, total: int, max_epochs: int = 3) -> dict:
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = Fraction(total - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        allocations = {source: scale * weights[source] for source in remaining}
        caps = {source: max_epochs * sizes[source] for source in remaining}
        targets |= {
            source: cap for source, cap in caps.items() if allocations[source] > cap
        } or allocations
    return targets


def removal_flags(sequences, window: int):
    seen = set()
    for doc_id, sequence in sorted(sequences):
        removal_mask = bytearray(len(sequence))
        for start in range(len(sequence) - window + 1):
            if (ngram := sequence[start : start + window]) in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(ngram)
        yield doc_id, removal_mask, [
            symbol
            for symbol, is_removed in zip(sequence, removal_mask)
            if not is_removed
        ]


def substring_dedup(texts, window=20):
    for doc_id, removal_mask, retained in removal_flags(
        [(i, tuple(split_words(text))) for i, text in texts], window
    ):
        yield doc_id, len(removal_mask), sum(removal_mask), digest(" ".join(retained))


def suffix_array_dedup(texts, window=100):
    for doc_id, removal_mask, retained in removal_flags(
        [(i, (text or "").encode()) for i, text in texts], window
    ):
        num_spans = sum(is_removed for is_removed, _ in groupby(removal_mask))
        yield doc_id, len(removal_mask), sum(removal_mask), num_spans, digest(
            bytes(retained)
        )


def line_dedup(texts, min_documents=3, min_length=20):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in texts]
    ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            ids_by_line[normalize(line)].add(doc_id)
    frequent_lines = {
        line: ids for line, ids in ids_by_line.items() if len(ids) >= min_documents
    }
    canonical_ids = {
        line: max(ids)
        for line, ids in frequent_lines.items()
        if len(line) >= min_length
    }
    for doc_id, lines in doc_lines:
        retained = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained), digest(
            "\n".join(retained)
        )


def token_groups(texts):
    """Encode each full text with both tokenizers and yield its aligned token groups as pairs of id lists."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )

    def piece_to_bytes(piece):
        is_byte = re.fullmatch("<0x[0-9A-F]{2}>", piece)
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    for doc_id, text in texts:
        b_ids = model.encode(text or "")
        pieces = [piece_to_bytes(model.id_to_piece(token_id)) for token_id in b_ids]
        if not text or b"".join(pieces) != f" {text}".encode():
            yield doc_id, []
            continue
        # Byte-level BPE tokens have one character per byte.
        a_encoding = tokenizer.encode(f" {text}", add_special_tokens=False)
        tokenizations = (a_encoding.tokens, a_encoding.ids), (pieces, b_ids)
        offset_maps = [
            dict(zip(accumulate(map(len, tokens)), ids))
            for tokens, ids in tokenizations
        ]
        groups = [([], [])]
        for end in sorted(offset_maps[0].keys() | offset_maps[1].keys()):
            for offset_map, token_ids in zip(offset_maps, groups[-1]):
                token_ids += [offset_map[end]] if end in offset_map else []
            if end in offset_maps[0] and end in offset_maps[1]:
                groups.append(([], []))
        yield doc_id, groups[:-1]


def format_groups(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, token_ids)) for token_ids in group)
        for group in groups
    )


def token_alignment(texts):
    aligned = list(token_groups(texts))
    max_counts = Counter()
    link_counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    for (_, b_id), freq in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], freq)
    for doc_id, groups in aligned:
        sizes = (sum(len(group[side]) for group in groups) for side in range(2))
        links = [(link_counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        scores = sum(freq == max_freq for freq, max_freq in links), sum(
            freq for freq, _ in links
        )
        yield doc_id, *sizes, len(groups), len(links), *scores, (
            digest(format_groups(groups)) if groups else ""
        )


def importance_resampling(
    texts, targets=TARGET_TEXTS, percent=25, max_run=2, buckets=10_000, seed=7
):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def hash_ngrams(text):
        ngrams = (
            ngram
            for length in range(1, max_run + 1)
            for ngram in sliding_windows(tokenize(text), length)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % buckets for ngram in ngrams]

    source = Counter(bucket for _, text in texts for bucket in hash_ngrams(text))
    target = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    source_total = source.total() + buckets
    target_total = target.total() + buckets
    log_ratios = {
        i: math.floor(
            1000
            * math.log(
                (target[i] + 1) * source_total / ((source[i] + 1) * target_total)
            )
        )
        for i in source
    }
    rows, candidates = [], []
    for doc_id, text in texts:
        features = hash_ngrams(text)
        weight = (
            sum(log_ratios[bucket] for bucket in features) // len(features)
            if features
            else 0
        )
        uniform = (int(digest(f"{seed}:{doc_id}")[:8], 16) + 0.5) / 4294967296
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        rows.append((doc_id, len(features), weight, score))
        candidates += [(-score, doc_id)] if len(tokenize(text)) >= 20 else []
    sampled = sorted(candidates)[: percent * len(candidates) // 100]
    ranks = {doc_id: rank for rank, (_, doc_id) in enumerate(sampled, start=1)}
    return [(*row, ranks.get(row[0])) for row in rows]


def count_character_classes(text: str) -> list[int]:
    return [len(regex.findall(pattern, text)) for pattern in CHARACTER_CLASSES.values()]


def count_stripped_words(text: str) -> Counter:
    return Counter(re.sub(r"[.,;:!?]\Z", "", word) for word in split_words(text))


def build_language_reference(texts: list[str], common_words) -> LanguageReference:
    per_mille = [
        [int(1000 * (n / len(text)) + 0.5) for n in count_character_classes(text)]
        for text in texts
    ]
    medians = list(map(statistics.median, zip(*per_mille)))
    word_counts = count_stripped_words(" ".join(texts))
    return LanguageReference(
        {
            word: (word_counts[word] + word_counts[word.capitalize()])
            / word_counts.total()
            for word in common_words
        },
        {
            name: median / max(1000, sum(medians))
            for name, median in zip(CHARACTER_CLASSES, medians)
        },
    )


def compute_quality_results(texts, references):
    """Yield each document's ``kept`` flag and its character-class and word Jensen-Shannon distances.

    Every text must contain words and be in a language that has a reference.
    """

    def js_distance(counts, total, expected):
        observed = [n / total for n in (*counts, total - sum(counts))]
        pairs = zip(observed, [*expected, max(0, 1 - sum(expected))])
        return math.sqrt(
            sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p)
            / 2
        )

    def is_within_limit(distance, limit, num_bins, total):
        return distance**2 <= limit**2 + (num_bins - 1) / (8 * total * math.log(2))

    for (doc_id, text), (*_, failed) in zip(texts, quality_counts(texts)):
        word_counts, class_distances, word_distances = (
            count_stripped_words(text),
            [],
            [],
        )
        for ref in references:
            class_distances.append(
                js_distance(
                    count_character_classes(text),
                    len(text),
                    ref.character_classes.values(),
                )
            )
            common_counts = [
                word_counts[word] + word_counts[word.capitalize()]
                for word in ref.common_words
            ]
            word_distances.append(
                js_distance(
                    common_counts, word_counts.total(), ref.common_words.values()
                )
            )
        passes_class_check = len(text) < 200 or is_within_limit(
            min(class_distances), 0.25, 5, len(text)
        )
        kept = (
            not failed
            and passes_class_check
            and is_within_limit(min(word_distances), 0.27, 21, word_counts.total())
        )
        yield doc_id, kept, min(class_distances), min(word_distances)


def spark_xxhash64(*values: bytes) -> int:
    """Compute Spark's ``xxhash64`` over serialized values, using each value's hash as the seed for the next."""
    state = 42
    for value in values:
        state = xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def source_mix(rows, block_words=2048):
    """Return each (id, text, source) row's word count, source size, target and sampled word count for seed 0."""
    pack_int = struct.Struct("<i").pack
    pack_long = struct.Struct("<q").pack

    def layout_sort_key(row):
        text_hash = spark_xxhash64((row[1] or "").encode(), pack_int(0))
        return spark_xxhash64(
            struct.pack(">Qq", row[0] + 2**63, text_hash), pack_int(0)
        )

    def permute_index(index, size, key):
        for round_id in map(pack_int, range(1, 49)):
            partner = (spark_xxhash64(key, round_id) - index) % size
            index = (
                partner
                if spark_xxhash64(key, round_id, pack_long(max(index, partner))) < 0
                else index
            )
        return index

    word_doc_ids = {
        source: []
        for source in sorted({row[2] for row in rows}, key=lambda s: (s is None, s))
    }
    for doc_id, text, source in sorted(rows, key=layout_sort_key):
        word_doc_ids[source] += [doc_id] * len(split_words(text))
    sizes = {source: len(doc_ids) for source, doc_ids in word_doc_ids.items()}
    sampled_counts = Counter()
    targets = source_targets(
        sizes, dict(zip(sizes, cycle((1, 2, 3)))), sum(sizes.values())
    )
    for source, doc_ids in word_doc_ids.items():
        num_full_blocks, stream = len(doc_ids) // block_words, []
        for epoch in range(3):
            encoded_source = [] if source is None else [source.encode()]
            key = pack_long(
                spark_xxhash64(*encoded_source, pack_long(epoch), pack_int(0))
            )
            for block in [
                *(
                    permute_index(i, num_full_blocks, key)
                    for i in range(num_full_blocks)
                ),
                num_full_blocks,
            ]:
                stream += doc_ids[block * block_words : (block + 1) * block_words]
        sampled_counts.update(stream[: math.floor(targets[source] + Fraction(1, 2))])
    return [
        (i, len(split_words(text)), sizes[s], float(targets[s]), sampled_counts[i])
        for i, text, s in rows
    ]
