-- uses: register_current
locations AS (
  SELECT address_key, lat, lng FROM register_current WHERE lat IS NOT NULL AND lng IS NOT NULL
)
