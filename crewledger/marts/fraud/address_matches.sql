WITH cleaned AS (
    SELECT user_id, regexp_replace(street, '[^0-9]', '', 'g') AS digits,
           [array_to_string(regexp_extract_all(
                translate(part, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9]|[^\x00-\x7F]'), '')
            FOR part IN [postal_country, postal_code, street]] AS parts
    FROM account_details
), homes AS (
    SELECT * FROM cleaned WHERE parts[1] != '' AND parts[2] != '' AND parts[3] != ''
), pairs AS (
    -- levenshtein counts bytes, so the characters of each pair are first spelled with one byte each.
    SELECT a.user_id, b.user_id AS other_user,
           array_to_string(list_distinct(string_split(a.parts[3] || b.parts[3], '')), '') AS used,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes,
           levenshtein(translate(a.parts[3], used, bytes), translate(b.parts[3], used, bytes)) AS edits
    FROM homes a JOIN homes b ON a.parts[1:2] = b.parts[1:2] AND a.digits = b.digits AND a.user_id != b.user_id
)
SELECT user_id, other_user, edits FROM pairs WHERE edits <= 2
