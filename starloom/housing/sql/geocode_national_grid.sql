SELECT postcode_key AS postcode, eastings, northings, latitude, longitude
FROM geocoded_entries
WHERE grid = 'national'
