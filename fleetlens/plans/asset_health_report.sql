-- The asset health report: one row per active position. A position's report
-- fields come from its activator's daily report with the highest report_id;
-- measures are rounded half to even; a disconnected position is 'Gateway
-- Offline' when an offline gateway of its facility last reported within 12 h
-- of its last signal.
WITH
lk AS (SELECT DISTINCT kind, id, name FROM lookups),
daily_all AS (
    SELECT report_id,
           report->>'$.id' AS sid,
           report->>'$.batteryLifeForecast' AS blf,
           report->>'$.initialBatteryVoltage' AS ibv,
           report->>'$.temperature' AS temp,
           report->>'$.lastCollectRSSI' AS rssi_t,
           report->>'$.gatewayId' AS gateway_id,
           report->>'$.firmware' AS fw,
           report->>'$.batteryConsumption' AS cons,
           report->>'$.isRetrofit' AS is_retrofit,
           report->>'$.hardwareVersion' AS hardware,
           report->>'$.batch' AS batch,
           report->>'$.acquisitionInterval' AS acquisition_interval,
           report->>'$.spectralWindow' AS sw,
           report->>'$.isGatewayOnFacility' AS gateway_on_facility,
           report->>'$.isGatewayConnected' AS gateway_connected
    FROM summaries
    WHERE CASE WHEN json_valid(report) THEN json_type(report) = 'OBJECT'
               AND report->>'$.type' = 'DAILY' ELSE FALSE END
),
daily AS (
    SELECT * FROM daily_all QUALIFY row_number() OVER (PARTITION BY sid ORDER BY report_id DESC) = 1
),
pos AS (
    SELECT
        c.name AS company, f.name AS facility, a.name AS asset, p.name AS position_name, p.id AS position_id,
        p.battery_voltage AS voltage,
        st.name AS st_name, st.id AS st_id, bt.id AS bt_id,
        CASE WHEN json_valid(p.details) THEN p.details->>'$.measures[0].label' END AS label,
        right(b.activator_id, 6) AS qr_code,
        date_trunc('minute', b.updated_at - INTERVAL 3 HOUR) AS activated_at,
        date_trunc('minute', p.last_acquisition_at - INTERVAL 3 HOUR) AS last_signal_at,
        r.name AS representative, c.id AS company_id, f.id AS facility_id, a.id AS asset_id,
        b.activator_id, p.acquisition_count, sec.name AS sector, c.complement,
        u.name AS installer, ru.name AS installer_representative, u.profile AS installer_profile,
        sat.name AS asset_type
    FROM positions p
    JOIN boards b ON b.id = p.board_id
    JOIN assets a ON a.id = b.asset_id
    JOIN facilities f ON f.id = a.facility_id
    JOIN companies c ON c.id = f.company_id
    LEFT JOIN representatives r ON r.id = c.representative_id
    LEFT JOIN lk sec ON sec.kind = 'sector' AND sec.id = a.sector_id
    LEFT JOIN lk sat ON sat.kind = 'sys_asset_type' AND sat.id = a.sys_asset_type_id
    LEFT JOIN lk st ON st.kind = 'sensor_type' AND st.id = p.sensor_type_id
    LEFT JOIN lk bt ON bt.kind = 'board_type' AND bt.id = b.board_type_id
    LEFT JOIN users u ON u.id = b.updated_by
    LEFT JOIN representatives ru ON ru.id = u.representative_id
    WHERE p.deleted_at IS NULL AND p.visible = TRUE AND b.activator_id IS NOT NULL AND c.skip_metrics = FALSE
),
typed AS (
    SELECT *,
        CASE
            WHEN bt_id = 5 AND st_id = 1 THEN 'Modelo EX'
            WHEN st_name = 'Mod Bus' THEN
                CASE
                    WHEN contains(lower(label), 'vazão') OR contains(lower(label), 'velocidade')
                      OR contains(lower(label), 'volume') OR contains(lower(label), 'consumo') THEN 'Vazão / Hidrômetro'
                    WHEN contains(lower(label), 'nível') THEN 'Nível'
                    WHEN contains(lower(label), 'status') THEN 'ON/OFF'
                    WHEN contains(lower(label), 'pressão') THEN 'Pressão'
                    WHEN contains(lower(label), 'temperatura') THEN 'Temperatura Mod Bus'
                    WHEN contains(lower(label), 'tensão') OR contains(lower(label), 'totalizador')
                      OR contains(lower(label), 'corrente') THEN 'Multimedidor'
                    ELSE 'Outro'
                END
            ELSE st_name
        END AS sensor_type,
        CASE
            WHEN complement IS NULL THEN 'Vazio'
            WHEN contains(lower(complement), 'carteira 1') THEN 'Carteira 1'
            WHEN contains(lower(complement), 'carteira 2') THEN 'Carteira 2'
            WHEN contains(lower(complement), 'carteira 3') THEN 'Carteira 3'
            WHEN contains(lower(complement), 'carteira') THEN 'Carteira'
            ELSE 'Vazio'
        END AS portfolio,
        regexp_replace(
            replace(replace(replace(replace(replace(lower(complement), 'carteira 1', ''), 'carteira 2', ''),
                    'carteira 3', ''), 'carteira', ''), ',', ''),
            '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
            '', 'g') AS note_stripped
    FROM pos
),
joined AS (
    SELECT t.*, d.* EXCLUDE (sid) FROM typed t LEFT JOIN daily d ON d.sid = t.activator_id
),
num AS (
    SELECT *,
        CASE WHEN regexp_full_match(rssi_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(rssi_t AS DOUBLE) END AS rssi_v,
        CASE WHEN regexp_full_match(ibv, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(ibv AS DOUBLE) END AS initial_voltage,
        CASE WHEN regexp_full_match(cons, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(cons AS DOUBLE) END AS consumption,
        CASE WHEN regexp_full_match(temp, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(temp AS DOUBLE) END AS temperature,
        CASE WHEN regexp_full_match(coalesce(blf, '0'), '-?\d+')
              AND TRY_CAST(coalesce(blf, '0') AS BIGINT) BETWEEN -9223286400000 AND 9223372036854
             THEN date_trunc('minute', epoch_ms(TRY_CAST(coalesce(blf, '0') AS BIGINT)) - INTERVAL 3 HOUR)
        END AS battery_forecast_at,
        CASE WHEN regexp_full_match(sw, '[ \t\n\r\f\x0b]*[+-]?\d+[ \t\n\r\f\x0b]*')
             THEN TRY_CAST(trim(sw, E' \t\n\r\f\x0b') AS BIGINT) END AS sw_v,
        CASE WHEN regexp_matches(fw, '\pL') THEN fw ELSE 'Indefinido' END AS firmware
    FROM joined
),
inv AS (
    SELECT
        company, facility, asset, position_name, position_id,
        CASE WHEN TIMESTAMP '2024-01-30 21:00:00' - last_signal_at < INTERVAL 3 HOUR THEN 'Sim' ELSE 'Não' END AS connected,
        CASE WHEN rssi_v IS NULL THEN 0.0
             WHEN rssi_v >= 0 AND rssi_v < 10 AND rssi_v * 10 = round(rssi_v * 10) THEN rssi_v * 10
             ELSE rssi_v END AS rssi,
        battery_forecast_at, initial_voltage, voltage, consumption, temperature,
        sensor_type, qr_code, activated_at, last_signal_at, gateway_id, firmware, representative,
        company_id, facility_id, asset_id, activator_id, acquisition_count, sector,
        CASE
            WHEN complement IS NULL OR complement = '' OR note_stripped = '' THEN 'Vazio'
            ELSE array_to_string(list_transform(
                regexp_extract_all(note_stripped, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'),
                lambda x: CASE WHEN regexp_matches(x, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')
        END AS company_note,
        portfolio, hardware, is_retrofit, batch, acquisition_interval,
        CASE WHEN sw_v < 0 THEN -((-sw_v) // 2) ELSE sw_v // 2 END AS spectral_window,
        gateway_on_facility,
        CASE WHEN activated_at IS NOT NULL AND last_signal_at IS NOT NULL
             THEN CAST(greatest(floor(date_diff('minute', activated_at, last_signal_at) / 1440.0), 0) AS BIGINT)
        END AS service_life_days,
        gateway_connected, installer, installer_representative, installer_profile, asset_type,
        CASE
            WHEN sensor_type IS DISTINCT FROM 'Vibração e temperatura' THEN 'Indefinido'
            WHEN hardware = '1.3' THEN '1.3'
            WHEN firmware IN ('FwC-1.7', 'FwC-1.6', 'FwC-1.7-rc0') THEN '1.2'
            ELSE '1.1'
        END AS version,
        CASE
            WHEN installer_profile IN ('CLIENTE_MASTER_VIEW', 'CLIENTE_MASTER', 'CLIENTE_COMUM', 'MESA_ANALISTA') THEN 'Cliente'
            WHEN installer_profile IN ('MESA_MASTER', 'EXECUTIVO_MASTER') THEN 'Fornecedor'
            ELSE 'Representante'
        END AS installed_by
    FROM num
),
outages AS (
    SELECT facility_id, heartbeat_at FROM (
        SELECT
            CASE
                WHEN regexp_full_match(facility_id, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND TRY_CAST(facility_id AS DOUBLE) = floor(TRY_CAST(facility_id AS DOUBLE))
                THEN CAST(TRY_CAST(facility_id AS DOUBLE) AS BIGINT)
            END AS facility_id,
            CASE
                WHEN health_check_ms BETWEEN -9223286400000 AND 9223372036854
                THEN date_trunc('minute', epoch_ms(health_check_ms) - INTERVAL 3 HOUR)
            END AS heartbeat_at
        FROM gateways
    )
    WHERE facility_id IS NOT NULL AND heartbeat_at IS NOT NULL
      AND heartbeat_at < TIMESTAMP '2024-01-30 21:00:00' - INTERVAL 30 MINUTE
)
SELECT
    inv.* REPLACE (
        CASE WHEN round_even(initial_voltage * 100, 0) / 100 = 0 THEN 0.0 ELSE round_even(initial_voltage * 100, 0) / 100 END AS initial_voltage,
        CASE WHEN round_even(voltage * 100, 0) / 100 = 0 THEN 0.0 ELSE round_even(voltage * 100, 0) / 100 END AS voltage,
        CASE WHEN round_even(consumption * 1000, 0) / 1000 = 0 THEN 0.0 ELSE round_even(consumption * 1000, 0) / 1000 END AS consumption,
        CASE WHEN round_even(temperature, 0) = 0 THEN 0.0 ELSE round_even(temperature, 0) END AS temperature
    ),
    CASE
        WHEN connected = 'Não' AND EXISTS (
            SELECT 1 FROM outages o
            WHERE o.facility_id = inv.facility_id
              AND abs(date_diff('minute', o.heartbeat_at, inv.last_signal_at)) <= 720)
        THEN 'Gateway Offline' ELSE 'Normal'
    END AS problem_1,
    '' AS problem_2, '' AS problem_3, '' AS problem_4,
    'https://fleet.example/positions/' || CAST(position_id AS VARCHAR) || '?tab=global' AS link
FROM inv
