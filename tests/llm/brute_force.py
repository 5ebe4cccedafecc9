"""Simple, unoptimized reference implementations of the corpus operators."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def statistics(text: str | None) -> dict:
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    }


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words(lower_ascii(text))
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            changed |= components[src] != components[dst]
            components[src] = components[dst] = min(components[src], components[dst])
    return components


def cluster_near_duplicates(texts: dict[int, str | None]) -> dict[int, int]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    return find_connected_components(
        shingles,
        [
            (a, b)
            for a, b in pairs
            if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
        ],
    )


def tokenize_license_text(text: str | None) -> list[str]:
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", lower_ascii(text))


def find_phrase_positions(
    text: str | None, phrases: dict[str, str]
) -> list[tuple[int, str]]:
    tokens = tokenize_license_text(text)
    patterns = [(phrase.split(), label) for phrase, label in phrases.items()]
    return [
        (i, label)
        for i in range(len(tokens))
        for terms, label in patterns
        if tokens[i : i + len(terms)] == terms
    ]


def find_notice_matches(
    text: str | None, templates, percent: int, block_words: int
) -> set[tuple[int, str, float]]:
    bigrams = list(pairwise(tokenize_license_text(text)))
    blocks = {
        start: set(bigrams[start : start + block_words])
        for start in range(0, len(bigrams), block_words // 2)
    }
    notices = [
        (label, set(pairwise(tokenize_license_text(notice))))
        for label, notice in templates
    ]
    return {
        (start, label, len(block & notice) / len(notice))
        for start, block in blocks.items()
        for label, notice in notices
        if 100 * len(block & notice) >= percent * len(notice)
    }


def hash_ngrams(text: str | None, n_buckets: int, max_n: int) -> list[int]:
    tokens = tokenize_license_text(text)
    ngrams = (
        tokens[i : i + n]
        for n in range(1, max_n + 1)
        for i in range(len(tokens) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def importance_ranks(
    rows, targets, n_buckets=10_000, max_n=2, min_words=20, percent=25
) -> list[tuple]:
    """Return (doc_id, n_features, weight, score, rank, n_words) for each row."""
    features = [hash_ngrams(text, n_buckets, max_n) for _, text in rows]
    raw_counts = Counter(bucket for doc_features in features for bucket in doc_features)
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams(text, n_buckets, max_n)
    )
    n_raw = raw_counts.total() + n_buckets
    n_target = target_counts.total() + n_buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * n_raw
                / ((raw_counts[bucket] + 1) * n_target)
            )
        )
        for bucket in raw_counts
    }
    results = []
    for (doc_id, text), doc_features in zip(rows, features):
        weight = sum(log_ratios[bucket] for bucket in doc_features) // max(
            len(doc_features), 1
        )
        uniform_sample = (
            int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = (
            None
            if doc_id is None
            else weight + math.floor(-1000 * math.log(-math.log(uniform_sample)))
        )
        results.append(
            [
                doc_id,
                len(doc_features),
                weight,
                score,
                None,
                len(tokenize_license_text(text)),
            ]
        )
    candidates = [row for row in results if row[0] is not None and row[5] >= min_words]
    candidates.sort(key=lambda row: (-row[3], row[0], row[5]))
    for rank, row in enumerate(candidates[: len(candidates) * percent // 100], start=1):
        row[4] = rank
    return [*map(tuple, results)]


def split_url(url: str | None) -> tuple[str, str]:
    address = (url or "").partition("://")[2].replace("#", "?").partition("?")[0]
    host, slash, path = address.partition("/")
    return lower_ascii(host), slash + path


def find_matching_rule(url: str | None, rules) -> tuple:
    host, path = split_url(url)
    matches = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best = max(
        matches,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        default=None,
    )
    return (best.host + best.path, best.verdict) if best else (None, None)


def group_conversations(rows) -> dict[int, list[tuple[str, str]]]:
    """Group (conv_id, turn, role, text) rows into an ordered list of (role, text) turns per conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (-math.inf if turn is None else turn, role or "", text or "")
            )
    return {
        conv_id: [turn[1:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def build_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            ids_by_prefix[tuple(conversations[conv_id][:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_bytes[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )

    def build_row(node: tuple, ids: list[int]) -> tuple:
        parent = ids_by_prefix[node[:-1]][0] if node else None
        terminal_ids_hash = hashlib.sha256(
            ",".join(
                str(conv_id)
                for conv_id in ids
                if len(conversations[conv_id]) == len(node)
            ).encode()
        ).hexdigest()
        return (
            ids[0],
            len(node),
            parent,
            len(ids),
            child_counts[node],
            leaf_counts[node],
            saved_bytes[node],
            terminal_ids_hash,
        )

    return sorted(build_row(*item) for item in ids_by_prefix.items())


def tokenize_toxicity_text(text: str) -> list[str]:
    return re.sub(
        f"[{re.escape(string.punctuation)}«»„“”‚‘’…–—¡¿]", " ", text.lower()
    ).split()


def extract_toxicity_features(tokens: list[str]) -> Counter:
    counts = Counter(f"{word} " for word in tokens)
    counts.update(
        word[:size] for word in tokens for size in range(3, min(len(word), 8) + 1)
    )
    return Counter({feature: min(count, 4) for feature, count in counts.items()})


def generate_counterfactuals(
    text: str, groups
) -> list[tuple[list[str], list[list[str]]]]:
    """Return the tokens of each sentence containing an identity term, paired with its term-swapped variants."""
    results = []
    for tokens in map(tokenize_toxicity_text, re.split(r"[.!?\n]", text)):
        if swaps := [
            pair
            for group in groups
            for pair in permutations(group, 2)
            if pair[0] in tokens
        ]:
            results.append(
                (
                    tokens,
                    [
                        [replacement if word == term else word for word in tokens]
                        for term, replacement in swaps
                    ],
                )
            )
    return results


def compute_logit_pairing_penalty(texts, groups, weights: dict[str, float]) -> float:
    def logit(tokens: list[str]) -> float:
        return sum(
            weights.get(feature, 0) * count
            for feature, count in extract_toxicity_features(tokens).items()
        )

    pairs = (pair for text in texts for pair in generate_counterfactuals(text, groups))
    return sum(
        (logit(original) - logit(variant)) ** 2 / len(variants)
        for original, variants in pairs
        for variant in variants
    )
