SELECT id_persona, count(*) FILTER (is_vehicle) AS n_vehicle_rows,
       count(DISTINCT plate) AS n_plates,
       count(*) FILTER (NOT is_vehicle) AS n_property_rows, count(DISTINCT parcel) AS n_parcels,
       n_plates > 2 OR n_parcels > 1 AS over_limit
FROM @owned_assets
GROUP BY id_persona
