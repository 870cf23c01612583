-- uses: basket_sightings
select * from basket_sightings
