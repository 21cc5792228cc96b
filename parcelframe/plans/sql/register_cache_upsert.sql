-- uses: register_current
SELECT address_key, status, buildYear, plottageAr, parkingCount, buildingName, lat, lng, road_address,
       updated_at, n_attempts
FROM register_current
