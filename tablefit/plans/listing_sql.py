"""Independent SQL statements (DuckDB dialect) for the listing queries, used to test them.

Each constant states a query's result over the raw tables registered as views
under their own names. The CTE blocks are shared prefixes: the parsed rows,
then the cascade of grouped medians.
"""

# Raw listings parsed into typed rows (repeats collapsed).
PARSED_CTES = r"""
raw AS (SELECT DISTINCT * FROM car_listings),
stripped AS (
  SELECT *, string_split(Name, ' ') AS tok,
         rtrim(rtrim(Mileage, ' kmpl'), ' km/g') AS m_txt,
         rtrim(Engine, ' CC') AS e_txt,
         rtrim(Power, ' bhp') AS p_txt,
         split_part(New_Price, ' ', 1) AS np_txt
  FROM raw
),
parsed AS (
  SELECT s.s_no, s.Name,
         coalesce(a.brand, s.tok[1]) AS Brand,
         s.tok[2] || s.tok[3] AS Model,
         s.Location, s.Year, 2021 - s.Year AS Ageofcar, s.Kilometers_Driven,
         s.Fuel_Type, s.Transmission, s.Owner_Type,
         CASE WHEN s.m_txt = '0.0' THEN NULL
              WHEN regexp_full_match(s.m_txt, '[0-9]+(\.[0-9]+)?') THEN CAST(s.m_txt AS DOUBLE) END AS Mileage,
         CASE WHEN s.e_txt = '0.0' THEN NULL
              WHEN regexp_full_match(s.e_txt, '[0-9]+(\.[0-9]+)?') THEN CAST(s.e_txt AS DOUBLE) END AS Engine,
         CASE WHEN s.p_txt LIKE '%null%' THEN NULL
              WHEN regexp_full_match(s.p_txt, '[0-9]+(\.[0-9]+)?') THEN CAST(s.p_txt AS DOUBLE) END AS Power,
         nullif(s.Seats, 0) AS Seats,
         s.New_Price,
         CASE WHEN NOT regexp_full_match(s.np_txt, '[0-9]+(\.[0-9]+)?') THEN NULL
              WHEN regexp_full_match(s.New_Price, '[0-9]+(\.[0-9]+)? Lakh') THEN CAST(s.np_txt AS DOUBLE)
              ELSE CAST(s.np_txt AS DOUBLE) * 100 END AS new_price_num,
         s.Price
  FROM stripped s LEFT JOIN brand_aliases a ON a.token = s.tok[1]
  WHERE s.Name IS NOT NULL AND s.tok[2] || s.tok[3] IS NOT NULL
)"""

# The median cascade, one CTE per pass; a level only fills rows whose key is complete.
IMPUTED_CTES = PARSED_CTES + r""",
pass1 AS (
  SELECT * REPLACE (
    coalesce(Engine, CASE WHEN Name IS NOT NULL AND Year IS NOT NULL THEN median(Engine) OVER (PARTITION BY Name, Year) END) AS Engine,
    coalesce(Power, CASE WHEN Name IS NOT NULL AND Year IS NOT NULL THEN median(Power) OVER (PARTITION BY Name, Year) END) AS Power,
    coalesce(Mileage, CASE WHEN Name IS NOT NULL AND Year IS NOT NULL THEN median(Mileage) OVER (PARTITION BY Name, Year) END) AS Mileage,
    coalesce(new_price_num, CASE WHEN Name IS NOT NULL AND Year IS NOT NULL THEN median(new_price_num) OVER (PARTITION BY Name, Year) END) AS new_price_num)
  FROM parsed
),
pass2 AS (
  SELECT * REPLACE (
    coalesce(Engine, CASE WHEN Brand IS NOT NULL AND Model IS NOT NULL THEN median(Engine) OVER (PARTITION BY Brand, Model) END) AS Engine,
    coalesce(Power, CASE WHEN Brand IS NOT NULL AND Model IS NOT NULL THEN median(Power) OVER (PARTITION BY Brand, Model) END) AS Power,
    coalesce(Mileage, CASE WHEN Brand IS NOT NULL AND Model IS NOT NULL THEN median(Mileage) OVER (PARTITION BY Brand, Model) END) AS Mileage,
    coalesce(Seats, CASE WHEN Name IS NOT NULL THEN median(Seats) OVER (PARTITION BY Name) END) AS Seats,
    coalesce(new_price_num, CASE WHEN Name IS NOT NULL THEN median(new_price_num) OVER (PARTITION BY Name) END) AS new_price_num)
  FROM pass1
),
pass3 AS (
  SELECT * REPLACE (
    coalesce(Engine, median(Engine) OVER ()) AS Engine,
    coalesce(Power, median(Power) OVER ()) AS Power,
    coalesce(Mileage, median(Mileage) OVER ()) AS Mileage,
    coalesce(Seats, CASE WHEN Model IS NOT NULL THEN median(Seats) OVER (PARTITION BY Model) END) AS Seats,
    coalesce(new_price_num, CASE WHEN Brand IS NOT NULL AND Model IS NOT NULL THEN median(new_price_num) OVER (PARTITION BY Brand, Model) END) AS new_price_num)
  FROM pass2
),
imputed AS (
  SELECT * REPLACE (
    coalesce(Seats, 5.0) AS Seats,
    coalesce(new_price_num, CASE WHEN Brand IS NOT NULL THEN median(new_price_num) OVER (PARTITION BY Brand) END) AS new_price_num)
  FROM pass3
),
complete AS (
  SELECT * FROM imputed
  WHERE s_no IS NOT NULL AND Name IS NOT NULL AND Brand IS NOT NULL AND Model IS NOT NULL
    AND Location IS NOT NULL AND Year IS NOT NULL AND Ageofcar IS NOT NULL
    AND Kilometers_Driven IS NOT NULL AND Fuel_Type IS NOT NULL AND Transmission IS NOT NULL
    AND Owner_Type IS NOT NULL AND Mileage IS NOT NULL AND Engine IS NOT NULL AND Power IS NOT NULL
    AND Seats IS NOT NULL AND new_price_num IS NOT NULL AND Price IS NOT NULL
),
cleaned AS (
  SELECT c.s_no, c.Location, c.Fuel_Type, c.Transmission, c.Owner_Type,
         coalesce(t.tier, c.Brand) AS Brand_Class,
         c.Kilometers_Driven, CAST(trunc(c.Engine) AS BIGINT) AS Engine, c.Ageofcar,
         c.Mileage, c.Power, c.Seats, c.Price,
         CASE WHEN c.Kilometers_Driven > 0 THEN ln(c.Kilometers_Driven) END AS Kilometers_Driven_log,
         CASE WHEN c.Price > 0 THEN ln(c.Price) END AS Price_log
  FROM complete c LEFT JOIN brand_tiers t ON t.brand = c.Brand
)"""

PARSED_LISTINGS_SQL = "WITH " + PARSED_CTES + "\nSELECT * FROM parsed"

IMPUTED_LISTINGS_SQL = "WITH " + IMPUTED_CTES + "\nSELECT * FROM imputed"

CLEAN_LISTINGS_SQL = "WITH " + IMPUTED_CTES + "\nSELECT * FROM cleaned"

BRAND_PRICE_STATS_SQL = "WITH " + IMPUTED_CTES + r"""
SELECT Brand, count(*) AS rows, median(Price) AS median_price, avg(Price) AS mean_price, max(Price) AS max_price
FROM complete GROUP BY Brand"""

COMPARABLE_LISTINGS_SQL = "WITH " + IMPUTED_CTES + r""",
pairs AS (
  SELECT t.s_no, c.s_no AS comparable_s_no, c.Price AS comparable_price,
         row_number() OVER (PARTITION BY t.s_no ORDER BY abs(c.Year - t.Year), abs(c.Kilometers_Driven - t.Kilometers_Driven), c.s_no) AS position
  FROM imputed t JOIN imputed c ON c.Brand = t.Brand AND c.Model = t.Model
  WHERE t.Price IS NULL AND c.Price > 0 AND t.Year IS NOT NULL AND c.Year IS NOT NULL
    AND t.Kilometers_Driven IS NOT NULL AND c.Kilometers_Driven IS NOT NULL
)
SELECT s_no, position, comparable_s_no, comparable_price FROM pairs WHERE position <= 5"""
