-- First portfolio token in the lower-cased company note.
SELECT id AS company_id,
    CASE
        WHEN contains(lower(complement), 'carteira 1') THEN 'Carteira 1'
        WHEN contains(lower(complement), 'carteira 2') THEN 'Carteira 2'
        WHEN contains(lower(complement), 'carteira 3') THEN 'Carteira 3'
        WHEN contains(lower(complement), 'carteira') THEN 'Carteira'
        ELSE 'Vazio'
    END AS portfolio
FROM companies
