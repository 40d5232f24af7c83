-- Accounts with cleaned geography and the number of accounts of their person.
WITH per_person AS (SELECT person_id, CAST(count(*) AS INT) AS n_accounts FROM shoppers GROUP BY person_id)
SELECT s.shopper_id, s.person_id,
       CASE WHEN regexp_full_match(regexp_replace(s.zip_prefix, '^\s+|\s+$', '', 'g'), '[0-9]{1,5}')
            THEN lpad(regexp_replace(s.zip_prefix, '^\s+|\s+$', '', 'g'), 5, '0') END AS zip_prefix,
       nullif(nfc_normalize(lower(regexp_replace(regexp_replace(s.city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))), '') AS city,
       CASE WHEN regexp_full_match(upper(regexp_replace(s.state, '^\s+|\s+$', '', 'g')), '[A-Z]{2}')
            THEN upper(regexp_replace(s.state, '^\s+|\s+$', '', 'g')) END AS state,
       p.n_accounts
FROM shoppers s LEFT JOIN per_person p ON s.person_id = p.person_id
