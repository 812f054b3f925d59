SELECT * FROM build_dim_specialty WHERE specialty_key <= 50
