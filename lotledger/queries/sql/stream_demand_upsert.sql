SELECT * FROM ${build_demand}
