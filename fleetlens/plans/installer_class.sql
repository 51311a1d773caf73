-- Installer class of each user from the exact profile text.
SELECT id AS user_id,
    CASE
        WHEN profile IN ('CLIENTE_MASTER_VIEW', 'CLIENTE_MASTER', 'CLIENTE_COMUM', 'MESA_ANALISTA') THEN 'Cliente'
        WHEN profile IN ('MESA_MASTER', 'EXECUTIVO_MASTER') THEN 'Fornecedor'
        ELSE 'Representante'
    END AS installed_by
FROM users
