WITH operators AS (
    SELECT unnest(CASE WHEN json_valid(body) THEN json_extract(body, '$.EVSEData[*]') END) AS sender
    FROM register_files
    WHERE dataset = 'evse'
), records AS (
    SELECT sender,
           unnest(coalesce(nullif(json_extract(sender, '$.EVSEDataRecord[*]'), []), [NULL]))
               AS record
    FROM operators
), powered AS (
    SELECT *, record ->> '$.ChargingFacilities[0].power' AS power FROM records
)
SELECT sender ->> 'OperatorID' AS operator_id, sender ->> 'OperatorName' AS operator_name,
       record ->> 'ChargingStationId' AS charging_station_id, record ->> 'EvseID' AS evse_id,
       record ->> '$.Address.City' AS city, record ->> '$.Address.PostalCode' AS postal_code,
       record ->> '$.Address.Street' AS street,
       CASE WHEN regexp_full_match(power, '[+-]?[0-9]*\.?[0-9]+') THEN power::DOUBLE END AS power_kw
FROM powered
