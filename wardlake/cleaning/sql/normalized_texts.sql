-- Each distinct cell text, normalized. DuckDB has NFC only, so the compatibility forms that
-- clinical sources commonly hold are spelled out: full-width ASCII, ligatures, Latin-1 signs.
WITH compatible AS (
    SELECT raw, array_to_string(list_transform(string_split(raw, ''), lambda c: CASE
        WHEN unicode(c) < 160 THEN c
        WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248)
        WHEN unicode(c) IN (160, 8239, 8287, 12288) OR unicode(c) BETWEEN 8192 AND 8202 THEN ' '
        ELSE coalesce(MAP {
            '¨': ' ' || chr(776), '¯': ' ' || chr(772), '´': ' ' || chr(769), '¸': ' ' || chr(807),
            '˜': ' ' || chr(771), 'ª': 'a', 'º': 'o', '¹': '1', '²': '2', '³': '3', 'µ': 'μ',
            '¼': '1⁄4', '½': '1⁄2', '¾': '3⁄4', '™': 'TM', '…': '...', 'ﬁ': 'fi', 'ﬂ': 'fl'
        }[c], c) END), '') AS t
    FROM (SELECT DISTINCT raw FROM source_cells WHERE raw IS NOT NULL)
), trimmed AS (
    SELECT raw, regexp_replace(
        nfc_normalize(t), '^[\pZ\t-\r\x1C-\x1F\x85]+|[\pZ\t-\r\x1C-\x1F\x85]+$', '', 'g') AS t
    FROM compatible
), repaired AS (
    SELECT raw, t, CASE
        WHEN NOT regexp_matches(t, '\xC3|\xC2|\xE2\x{20AC}|\x{FFFD}') THEN t
        WHEN regexp_matches(t, '[^\x00-\xFF]') THEN replace(t, chr(65533), '')
        ELSE coalesce(try(decode(unhex(array_to_string(
            list_transform(string_split(t, ''), lambda c: printf('%02x', unicode(c))), '')))), t)
        END AS mended
    FROM trimmed
)
SELECT raw, mended != t AS fixed, CASE
    WHEN lower(collapsed) NOT IN ('', 'na', 'n/a', 'null', 'none', 'nan', 'not available')
    THEN collapsed END AS text
FROM (SELECT *, regexp_replace(mended, '[\pZ\t-\r\x1C-\x1F\x85]+', ' ', 'g') AS collapsed FROM repaired)
