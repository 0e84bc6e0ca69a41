SELECT column_name, list_position(names, column_name)::INT AS column_position, cell.*
FROM (
    SELECT json_keys(to_json(houses)) AS names,
           {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
    FROM houses
) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (names))))
