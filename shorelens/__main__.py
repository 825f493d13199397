from shorelens.cli import main

main()
