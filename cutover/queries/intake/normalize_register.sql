SELECT CASE WHEN NOT isfinite(dossiernr) THEN NULL
            WHEN dossiernr = trunc(dossiernr) THEN dossiernr::HUGEINT::VARCHAR
            ELSE dossiernr::VARCHAR END AS id_product,
       omschrijving AS name_product, status AS status_product, bronnen AS source_systems,
       locatie AS location, interne_externe_levering AS in_external_delivery,
       scrumteam AS scrum_team, po_er_scrumteam AS po, afnemers AS consumers
FROM register_export
