-- Close shops with similar names. levenshtein counts bytes, so each pair is respelt in one-byte
-- letters first.
WITH sites AS (
  SELECT id, lat, lon, lower(rtrim(shop_name, ' ')) AS name, lower(rtrim(shop_code, ' ')) AS code
  FROM shops
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)
    AND rtrim(shop_name, ' ') <> ''
), pairs AS (
  SELECT a.id AS shop_a, b.id AS shop_b, a.name AS name_a, b.name AS name_b,
         2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
           AS distance_m,
         coalesce(a.code = b.code, false) AS same_code
  FROM sites a JOIN sites b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001 AND a.id < b.id
), close AS (
  SELECT *, list_distinct(string_split(name_a || name_b, '')) AS letters
  FROM pairs WHERE distance_m <= 100
)
SELECT shop_a, shop_b, distance_m, levenshtein(
         array_to_string([chr(list_position(letters, c)) FOR c IN string_split(name_a, '')], ''),
         array_to_string([chr(list_position(letters, c)) FOR c IN string_split(name_b, '')], '')
       )::INT AS name_edits, same_code
FROM close
WHERE name_edits <= 2
