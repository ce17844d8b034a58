SELECT * FROM (VALUES
    ('Under 18', -2147483648, 17), ('18–25', 18, 25), ('26–39', 26, 39),
    ('40–59', 40, 59), ('60–74', 60, 74), ('75+', 75, 2147483647)
) AS bands(band, youngest, oldest)
