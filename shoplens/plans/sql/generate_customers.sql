-- Generated customers 1..n (n = distinct customer ids of the given table), seed 42, dated back from 2025-11-13.
WITH ids AS (SELECT range AS id FROM range(1, (SELECT count(DISTINCT customer_id) FROM customers) + 1)),
c AS (SELECT id, ['Ada', 'Ben', 'Cora', 'Dev', 'Elif', 'Finn', 'Gia', 'Hugo', 'Ines', 'Jon', 'Kira', 'Liam', 'Mina', 'Noah', 'Olga', 'Pia', 'Quinn', 'Rosa', 'Sami', 'Tara', 'Uma', 'Vik', 'Wen', 'Xena', 'Yara', 'Zane', 'Amir', 'Bea', 'Cai', 'Dora'][CAST(CAST(('0x' || substr(md5('42|customers|first|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 30 AS BIGINT) + 1] AS first_name, ['Abbott', 'Baker', 'Castillo', 'Dunn', 'Ellis', 'Fischer', 'Garcia', 'Hale', 'Iqbal', 'Jensen', 'Kowalski', 'Lopez', 'Moreau', 'Nakamura', 'Okafor', 'Patel', 'Quist', 'Rossi', 'Silva', 'Tanaka', 'Ueda', 'Varga', 'Weber', 'Xu', 'Young', 'Zimmer'][CAST(CAST(('0x' || substr(md5('42|customers|last|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 26 AS BIGINT) + 1] AS last_name FROM ids)
SELECT CAST(id AS BIGINT) AS customer_id, first_name, last_name,
       lower(first_name) || '.' || lower(last_name) || CAST(id AS VARCHAR) || '@example.com' AS email,
       printf('+1-555-%03d-%04d', (0 + CAST(('0x' || substr(md5('42|customers|phone-a|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 1000), (0 + CAST(('0x' || substr(md5('42|customers|phone-b|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 10000)) AS phone,
       printf('%d %s %s', (1 + CAST(('0x' || substr(md5('42|customers|house|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 9999), ['Oak', 'Maple', 'Cedar', 'Pine', 'Elm', 'Birch', 'Willow', 'Aspen', 'Hill', 'Lake', 'River', 'Park', 'Spring', 'Meadow', 'Forest', 'Sunset'][CAST(CAST(('0x' || substr(md5('42|customers|street|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 16 AS BIGINT) + 1], ['Street', 'Avenue', 'Road', 'Lane', 'Drive', 'Court', 'Way', 'Place'][CAST(CAST(('0x' || substr(md5('42|customers|kind|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 8 AS BIGINT) + 1]) AS address,
       ['Ashford', 'Brookfield', 'Clearwater', 'Dover', 'Easton', 'Fairview', 'Greenville', 'Hartwell', 'Irvington', 'Jamestown', 'Kingsport', 'Lakewood', 'Milford', 'Newport', 'Oakdale', 'Pinehurst', 'Riverside', 'Salem', 'Troy', 'Westfield'][CAST(CAST(('0x' || substr(md5('42|customers|city|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 20 AS BIGINT) + 1] AS city,
       ['AL', 'AK', 'AZ', 'AR', 'CA', 'CO', 'CT', 'DE', 'FL', 'GA', 'HI', 'ID', 'IL', 'IN', 'IA', 'KS', 'KY', 'LA', 'ME', 'MD', 'MA', 'MI', 'MN', 'MS', 'MO', 'MT', 'NE', 'NV', 'NH', 'NJ', 'NM', 'NY', 'NC', 'ND', 'OH', 'OK', 'OR', 'PA', 'RI', 'SC', 'SD', 'TN', 'TX', 'UT', 'VT', 'VA', 'WA', 'WV', 'WI', 'WY'][CAST(CAST(('0x' || substr(md5('42|customers|state|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 50 AS BIGINT) + 1] AS state,
       lpad(CAST((0 + CAST(('0x' || substr(md5('42|customers|zip|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 100000) AS VARCHAR), 5, '0') AS zip_code,
       DATE '2025-11-13' - CAST((0 + CAST(('0x' || substr(md5('42|customers|registered|' || CAST(id AS VARCHAR)), 1, 15)) AS UBIGINT) % 731) AS INTEGER) AS registration_date
FROM c
