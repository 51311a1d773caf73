-- Company note without portfolio tokens and commas, stripped and title-cased.
WITH n AS (
    SELECT id, complement,
        regexp_replace(
            replace(replace(replace(replace(replace(lower(complement), 'carteira 1', ''), 'carteira 2', ''),
                    'carteira 3', ''), 'carteira', ''), ',', ''),
            '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
            '', 'g') AS note_stripped
    FROM companies
)
SELECT id AS company_id,
    CASE
        WHEN complement IS NULL OR complement = '' OR note_stripped = '' THEN 'Vazio'
        ELSE array_to_string(list_transform(
            regexp_extract_all(note_stripped, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'),
            lambda x: CASE WHEN regexp_matches(x, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')
    END AS company_note
FROM n
