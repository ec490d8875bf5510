"""DuckDB reference queries for testing this package's queries, where SQL can express them."""

_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _words(pattern: str) -> str:
    return f"regexp_extract_all(coalesce({_LOWER_CASE}, ''), '{pattern}')"


_SPACED_WORDS = _words(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS n_chars,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)
"""

# Covers every column of `language_model_scores` except the interpolated model's score. DuckDB has
# no CRC-32, so a `folds` table must specify which documents are held out.
ADD_ONE_UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_SPACED_WORDS}, '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

BENCHMARK_OVERLAPS = f"""
WITH texts AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS n
    FROM benchmark WHERE n > 0
), windows AS (
    SELECT item, n, unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM items
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS first_word,
           unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT n FROM items)
), hits AS (
    SELECT doc_id, item, unnest(range(first_word, first_word + n)) AS word
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
