"""A slow, sequential, pure-Python model of the message pipeline, used as a test oracle.

It follows the written rules directly (strict JSON, ordered deletions, greedy longest
match, arbitrary-precision token hashes, a sequential keep-first walk, all-pairs Hamming
search), so the distributed operators can be compared with it on small inputs.
"""

from __future__ import annotations

import json

import regex

FIELDS = ("uid", "body", "name", "group_no", "group_desc", "group_name", "time")
MARKER = "加入本群"


def _reject_constant(value):
    raise ValueError(value)


def parse(raw):
    """(fields dict, None) for a message, or (None, reason) for a reject."""
    if regex.fullmatch(r"[ \t\r\n]*", raw):
        return None, "blank"
    try:
        obj = json.loads(raw, parse_constant=_reject_constant)
    except ValueError:
        return None, "malformed"
    if not isinstance(obj, dict):
        return None, "malformed"
    uid = obj.get("uid")
    if uid is None or uid == "":
        return None, "no_uid"
    if obj.get("body") is None:
        return None, "no_body"

    def text(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        return json.dumps(v, ensure_ascii=False, separators=(",", ":"))

    return {f: text(obj.get(f)) for f in FIELDS}, None


def clean_delete(body):
    for t in (" ", "\n", "\t", "\r", "[表情]", "表情", "[图片]", "图片"):
        body = body.replace(t, "")
    return body


def clean_collapse(body):
    body = regex.sub(r"[ \n\t\r]+", " ", body)
    for t in ("[表情]", "表情", "[图片]", "图片"):
        body = body.replace(t, "")
    return regex.sub(r" +", " ", body).strip(" ")


_RUN = regex.compile(r"(\p{Han}+)|((?:(?!\p{Han})[\p{L}\p{N}])+)")


def tokenize(text, lexicon):
    out = []
    for han, other in _RUN.findall(text):
        if other:
            out.append(other)
            continue
        i = 0
        while i < len(han):
            best = 1
            for size in range(1, 6):
                if han[i : i + size] in lexicon and i + size <= len(han):
                    best = max(best, size)
            out.append(han[i : i + best])
            i += best
    return out


def token_hash(token, bits=64):
    if not token:
        return 0
    units = [
        int.from_bytes(token.encode("utf-16-be", "surrogatepass")[k : k + 2], "big")
        for k in range(0, len(token.encode("utf-16-be", "surrogatepass")), 2)
    ]
    mask = (1 << bits) - 1
    x = units[0] << 7
    for c in units:
        x = ((x * 1000003) ^ c) & mask
    return x ^ len(units)


def signed(v, bits=64):
    return v - (1 << bits) if v >> (bits - 1) else v


def simhash(words, bits=64):
    hashes = [token_hash(w, bits) for w in words]
    v = 0
    for i in range(bits):
        ones = sum((h >> i) & 1 for h in hashes)
        if 2 * ones >= len(hashes):
            v |= 1 << i
    return v


def hamming(a, b):
    return bin((a ^ b) & ((1 << 64) - 1)).count("1")


def words_of(body, lexicon, stops):
    return [t for t in tokenize(clean_delete(body), lexicon) if t not in stops]


def keep_first(rows, max_distance=7, block=lambda r: None):
    """rows: (order, fingerprint, row) sorted by order; the sequential walk."""
    kept, kept_by_block = [], {}
    for order, fp, row in sorted(rows, key=lambda r: r[0]):
        bucket = kept_by_block.setdefault(block(row), [])
        if any(hamming(fp, k) <= max_distance for k in bucket):
            continue
        bucket.append(fp)
        kept.append(row)
    return kept


def murmur3_bucket_hash(text, seed=42):
    """Spark's ``hash`` of a string: Murmur3 x86 32-bit, tail bytes mixed one at a time."""
    mask = 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    def mix_k1(k1):
        k1 = (k1 * 0xCC9E2D51) & mask
        return (rotl(k1, 15) * 0x1B873593) & mask

    def mix_h1(h1, k1):
        h1 ^= k1
        return (rotl(h1, 13) * 5 + 0xE6546B64) & mask

    data = text.encode("utf-8")
    h1 = seed
    aligned = len(data) - len(data) % 4
    for i in range(0, aligned, 4):
        h1 = mix_h1(h1, mix_k1(int.from_bytes(data[i : i + 4], "little")))
    for b in data[aligned:]:
        h1 = mix_h1(h1, mix_k1((b - 256 if b > 127 else b) & mask))
    h1 ^= len(data)
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & mask
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & mask
    h1 ^= h1 >> 16
    return h1 - (1 << 32) if h1 >> 31 else h1


NUMBER = regex.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def number(tok):
    if not NUMBER.fullmatch(tok):
        return None
    v = float(tok)
    return v if abs(v) != float("inf") else None


def parse_vector(value, dim=3):
    toks = regex.split(r"[ \t]+", value.strip(" \t"))
    vals = [number(t) for t in toks]
    return vals if len(vals) == dim and all(v is not None for v in vals) else None


def parse_labeled(value, n=8):
    parts = value.split(",")
    if len(parts) != 2:
        return None
    label = number(parts[0].strip(" \t"))
    feats = [number(t) for t in regex.split(r" +", parts[1].strip(" \t"))]
    if label is None or len(feats) != n or any(v is None for v in feats):
        return None
    return label, feats


class Tables:
    """The chat tables of one folder, read with pyarrow, and the model's results on them."""

    def __init__(self, folder):
        import pyarrow.parquet as pq

        def read(name):
            return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

        self.export = read("chat_export")
        self.arrivals = read("chat_arrivals")
        self.store = read("message_store")
        self.requests = read("id_requests")
        self.lexicon = {r["word"] for r in read("lexicon")}
        self.stops = {r["word"] for r in read("stop_words")}
        self.messages, self.rejects = {}, {}
        for r in self.export:
            m, why = parse(r["raw"])
            if m:
                self.messages[r["line_id"]] = dict(m, raw=r["raw"])
            else:
                self.rejects[r["line_id"]] = why
        self.words = {k: words_of(m["body"], self.lexicon, self.stops) for k, m in self.messages.items()}
        self.corpus = {
            k: m for k, m in self.messages.items()
            if not (len(self.words[k]) < 3 and MARKER in m["body"])
        }
        self.fps = {k: signed(simhash(self.words[k])) for k in self.corpus}
        seen, self.records = set(), {}
        for r in self.arrivals:
            if r["arrival_id"] in seen:
                continue
            seen.add(r["arrival_id"])
            m, why = parse(r["raw"])
            if m:
                self.records[r["arrival_id"]] = dict(m, raw=r["raw"])
        self.new_words = {
            k: words_of(m["body"], self.lexicon, self.stops) for k, m in self.records.items()
        }
        self.newcomers = {
            k: m for k, m in self.records.items()
            if len(self.new_words[k]) >= 3 and MARKER not in m["raw"]
        }
        self.new_fps = {k: signed(simhash(self.new_words[k])) for k in self.newcomers}
