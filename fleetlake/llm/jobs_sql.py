"""DuckDB SQL equivalents of the jobs, covering the logic that can be expressed in SQL."""

BENCHMARK_DECONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS size, array_to_string(words[first:first + 9], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS first FROM worded WHERE kind = 'item')
    WHERE len(words) > 0
), passages AS (
    SELECT id, size, unnest(list_transform(
        generate_series(1, len(words) - size + 1),
        lambda first: {'first': first, 'phrase': array_to_string(words[first:first + size - 1], ' ')}
    ), recursive := true)
    FROM worded, (SELECT DISTINCT size FROM windows) WHERE kind = 'document'
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT id, item_id, unnest(range(first, first + size)) AS place
          FROM passages JOIN windows USING (size, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE kind = 'document'
"""

BASE_QUALITY_STATISTICS = r"""
WITH worded AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), windows AS (
    SELECT doc_id, unnest(list_transform(
        generate_series(1, len(words) - 2), lambda first: {'first': first, 'phrase': words[first:first + 2]})) AS entry
    FROM worded
), repeated AS (
    SELECT doc_id, entry.first FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, entry.phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeat_words
    FROM (SELECT doc_id, unnest(range(first, first + 3)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
"""
