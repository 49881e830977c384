-- Base name of a path: the text after the last '/'.
CREATE OR REPLACE MACRO base_name(p) AS regexp_extract(p, '[^/]*$');
-- Locale-independent Unicode lower-casing: capital dotted I becomes i plus a
-- combining dot, and a sigma ending a cased word becomes the final form.
CREATE OR REPLACE MACRO lower_term(t) AS regexp_replace(
    lower(replace(t, 'İ', 'i' || chr(775))),
    '(\p{Ll}\p{Mn}*)σ(\p{Mn}*)($|[^\p{L}])', '\1ς\2\3', 'g');
-- Lines of a text: every CR LF, CR or LF ends a line.
CREATE OR REPLACE MACRO split_lines(b) AS
    CASE WHEN list_last(regexp_split_to_array(b, '\r\n|\r|\n')) = ''
         THEN regexp_split_to_array(b, '\r\n|\r|\n')[1:len(regexp_split_to_array(b, '\r\n|\r|\n')) - 1]
         ELSE regexp_split_to_array(b, '\r\n|\r|\n') END;
-- Lower-cased terms of one line or text.
CREATE OR REPLACE MACRO line_terms(l) AS list_transform(
    regexp_extract_all(l, '[\p{L}\p{Nd}\p{Mn}_]+|\A[^\p{L}\p{Nd}\p{Mn}_]+\z|(?:\A[^\p{L}\p{Nd}\p{Mn}_]*)?[^\p{L}\p{Nd}\p{Mn}_\s\x0B](?:[^\p{L}\p{Nd}\p{Mn}_]*\z|[^\p{L}\p{Nd}\p{Mn}_]*[^\p{L}\p{Nd}\p{Mn}_\s\x0B])?'),
    lambda x: lower_term(x));
-- Query words: lower-cased, split on the space character, empty pieces dropped.
CREATE OR REPLACE MACRO query_words(q) AS list_filter(string_split(lower_term(q), ' '), lambda w: w <> '');
-- A finite decimal or exponent number, else null.
CREATE OR REPLACE MACRO parse_number(s) AS
    CASE WHEN regexp_full_match(s, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(s AS DOUBLE)) THEN TRY_CAST(s AS DOUBLE) END;
-- Document files of the corpus listing.
CREATE OR REPLACE VIEW docs AS
    SELECT base_name(path) AS doc_id, path, size_bytes, modified_at, body FROM corpus_files
    WHERE NOT is_dir AND NOT starts_with(base_name(path), '.') AND NOT starts_with(base_name(path), '_');
CREATE OR REPLACE VIEW lines AS
    SELECT doc_id, path, CAST(i AS BIGINT) AS line_no, split_lines(body)[i] AS line
    FROM docs, range(1, len(split_lines(body)) + 1) t(i);
CREATE OR REPLACE VIEW tokens AS
    SELECT doc_id, path, line_no, CAST(j AS INTEGER) AS pos, line_terms(line)[j] AS term
    FROM lines, range(1, len(line_terms(line)) + 1) t(j);
CREATE OR REPLACE VIEW counts AS
    SELECT term, doc_id, count(*) AS cnt FROM tokens GROUP BY term, doc_id;
CREATE OR REPLACE VIEW n_docs AS SELECT count(DISTINCT doc_id) AS n FROM docs;
CREATE OR REPLACE VIEW dfs AS SELECT term, count(*) AS df FROM counts GROUP BY term;
CREATE OR REPLACE VIEW idx AS
    SELECT c.term, c.doc_id, 1 + log10(c.cnt) AS tf, log10(1 + (SELECT n FROM n_docs) / d.df) AS idf,
           (1 + log10(c.cnt)) * log10(1 + (SELECT n FROM n_docs) / d.df) AS weight
    FROM counts c JOIN dfs d USING (term);
-- JSON-lines records, classified.
CREATE OR REPLACE VIEW json_lines AS
    SELECT base_name(file_path) AS doc_id, file_path, line_no, line,
           CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
                WHEN NOT json_valid(lower_term(line)) THEN 'malformed'
                WHEN json_type(lower_term(line)) <> 'OBJECT' THEN 'not_object'
                WHEN json_extract_string(lower_term(line), '$.text') IS NULL THEN 'no_text' END AS reason,
           CASE WHEN json_valid(lower_term(line)) AND json_type(lower_term(line)) = 'OBJECT'
                THEN CASE json_type(lower_term(line), '$.text') WHEN 'DOUBLE' THEN CAST(CAST(json_extract_string(lower_term(line), '$.text') AS DOUBLE) AS VARCHAR)
                          ELSE json_extract_string(lower_term(line), '$.text') END END AS text
    FROM json_records;
CREATE OR REPLACE VIEW json_tokens AS
    SELECT doc_id, line_terms(text)[j] AS term FROM json_lines, range(1, len(line_terms(text)) + 1) t(j)
    WHERE reason IS NULL;
-- Search requests, deduplicated and classified.
CREATE OR REPLACE VIEW requests AS
    SELECT request_id, any_value(user_token) AS user_token, any_value(issued_at) AS issued_at,
           any_value(received_at) AS received_at, any_value(query) AS query, any_value(k) AS k,
           count(*) AS copies
    FROM search_log GROUP BY request_id;
CREATE OR REPLACE VIEW checked_requests AS
    SELECT *, CASE WHEN query IS NULL THEN 'null_query'
                   WHEN len(query_words(query)) = 0 THEN 'empty_query'
                   WHEN k IS NULL OR k <= 0 THEN 'bad_k' END AS reason
    FROM requests;
CREATE OR REPLACE VIEW valid_requests AS
    SELECT request_id, query, k, array_to_string(query_words(query), ' ') AS qkey FROM checked_requests
    WHERE reason IS NULL;
-- Posting and score export lines, parsed.
CREATE OR REPLACE VIEW posting_lines AS
    WITH t AS (
        SELECT export_path, line_no, line,
               CASE WHEN contains(export_path, '/tf/') THEN 'tf' WHEN contains(export_path, '/index/') THEN 'index' END AS kind
        FROM posting_exports),
    m AS (
        SELECT *, CASE kind WHEN 'tf' THEN regexp_extract(line, '(?s)\A(.*)_([^_\t]*)(?:\t([^\t]*))?\z', ['term', 'doc_id', 'v'])
                            WHEN 'index' THEN regexp_extract(line, '(?s)\A(.*)___([^_\t]*)(?:\t([^\t]*))?\z', ['term', 'doc_id', 'v']) END AS g,
                  CASE kind WHEN 'tf' THEN regexp_matches(line, '(?s)\A(.*)_([^_\t]*)(?:\t([^\t]*))?\z')
                            WHEN 'index' THEN regexp_matches(line, '(?s)\A(.*)___([^_\t]*)(?:\t([^\t]*))?\z') END AS ok
        FROM t)
    SELECT export_path, line_no, line, kind,
           CASE kind WHEN 'tf' THEN split_part(export_path, '/tf/', 1) WHEN 'index' THEN split_part(export_path, '/index/', 1) END AS run,
           g.term AS term, g.doc_id AS doc_id,
           CASE WHEN g.v = '' THEN 0.0 ELSE parse_number(trim(g.v)) END AS value,
           CASE WHEN line = '' THEN 'empty'
                WHEN kind IS NULL OR NOT ok OR (CASE WHEN g.v = '' THEN 0.0 ELSE parse_number(trim(g.v)) END) IS NULL THEN 'bad'
                ELSE 'valid' END AS status
    FROM m;
CREATE OR REPLACE VIEW valid_scores AS
    SELECT regexp_replace(export_path, '/[^/]*$', '') AS run, export_path, line_no,
           string_split(line, chr(9))[1] AS doc_id, parse_number(string_split(line, chr(9))[2]) AS score
    FROM score_exports
    WHERE len(string_split(line, chr(9))) = 2 AND string_split(line, chr(9))[1] <> ''
      AND parse_number(string_split(line, chr(9))[2]) IS NOT NULL;
