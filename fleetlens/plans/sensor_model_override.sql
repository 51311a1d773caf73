-- Final sensor type: the model label for board type 5 with sensor type 1.
WITH
lk AS (SELECT DISTINCT kind, id, name FROM lookups),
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
)
SELECT position_id, sensor_type FROM typed
