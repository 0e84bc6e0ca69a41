SELECT house_id,
       if(isfinite(lot_frontage), lot_frontage, 70) AS lot_frontage,
       if(isfinite(mas_vnr_area), mas_vnr_area, 0) AS mas_vnr_area,
       if(isfinite(garage_yr_blt), garage_yr_blt, 2030) AS garage_yr_blt,
       coalesce(alley, 'No Alley') AS alley,
       coalesce(mas_vnr_type, 'None') AS mas_vnr_type,
       coalesce(bsmt_qual, 'NB') AS bsmt_qual,
       coalesce(bsmt_cond, 'NB') AS bsmt_cond,
       coalesce(bsmt_exposure, 'NB') AS bsmt_exposure,
       coalesce(bsmt_fin_type1, 'NB') AS bsmt_fin_type1,
       coalesce(bsmt_fin_type2, 'NB') AS bsmt_fin_type2,
       coalesce(electrical, 'SBrkr') AS electrical,
       coalesce(fireplace_qu, 'NF') AS fireplace_qu,
       coalesce(garage_type, 'NG') AS garage_type,
       coalesce(garage_finish, 'NG') AS garage_finish,
       coalesce(garage_qual, 'NG') AS garage_qual,
       coalesce(garage_cond, 'NG') AS garage_cond,
       coalesce(pool_qc, 'NP') AS pool_qc,
       coalesce(fence, 'NFE') AS fence,
       coalesce(misc_feature, 'NM') AS misc_feature
FROM houses
